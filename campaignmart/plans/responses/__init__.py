"""Ingestion and maintenance of the campaign responses table."""
