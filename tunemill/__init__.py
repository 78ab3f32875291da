"""Spark jobs that load crawled responses from a music site and analyse listening behaviour."""

__version__ = "0.1.0"
