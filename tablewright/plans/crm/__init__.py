"""New customer feed: file ingestion and mean age tracking."""
