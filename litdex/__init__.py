"""Build a searchable catalogue of books and writers from an encyclopedia dump with Spark."""

__version__ = "0.1.0"
