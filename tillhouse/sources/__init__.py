"""Readers for tables, raw text feeds, databases, connectors and message streams."""
