"""Raw export ingestion and race calendar validation."""
