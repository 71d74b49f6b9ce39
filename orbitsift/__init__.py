"""Spark analytics for small-body catalogs and close-approach feeds."""

__version__ = "0.1.0"
