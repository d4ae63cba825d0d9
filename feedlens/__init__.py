"""Spark jobs that ingest, stream, archive and analyse web feeds."""

__version__ = "0.1.0"
