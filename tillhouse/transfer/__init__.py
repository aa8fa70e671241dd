"""Data transfer between file formats, databases, key-value stores and the table catalog."""
