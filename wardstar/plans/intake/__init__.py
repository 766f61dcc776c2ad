"""Ingestion of raw source files into validated landing tables."""
