"""Raw source definitions and the loaders that ingest them into the warehouse."""
