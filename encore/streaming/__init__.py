"""Structured Streaming versions of the ingest, de-duplication, counting and
sessionizing jobs."""
