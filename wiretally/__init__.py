"""Spark jobs that clean, enrich and report on the HTTP usage records of a mobile network."""

__version__ = "0.1.0"
