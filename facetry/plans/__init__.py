"""Multi-step plans that keep tables: the dataset catalog and ingest."""
