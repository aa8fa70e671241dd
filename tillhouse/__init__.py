"""Batch and streaming Spark jobs for point-of-sale, web shop, file feed and message data."""

__version__ = "0.1.0"
