"""Raw export ingestion and table storage."""
