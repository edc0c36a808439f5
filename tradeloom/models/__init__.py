"""Statistical models trained on the cleaned trade data."""
