"""Read the raw (bronze) tables and ingest them from text extracts and databases."""
