"""Spark jobs for counting, indexing, sorting and deduplicating text files and cell tables."""

__version__ = "0.2.0"
