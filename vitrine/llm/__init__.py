"""Training-data jobs: document tables in, cleaned, scored, searched and packed text out."""
