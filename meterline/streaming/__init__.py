"""Monitors over article-view events that run unchanged on batch or streaming DataFrames."""
