"""Trip-duration models: features, reproducible split, models and one-pass metrics."""
