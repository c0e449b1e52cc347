"""End-to-end jobs: each reads a folder of tables and returns one result DataFrame."""
