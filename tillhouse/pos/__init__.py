"""Ingestion, incremental updates and extracts for a restaurant chain's point-of-sale hub."""
