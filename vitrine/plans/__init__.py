"""Composite jobs: ingest, star build, warehouse load and the full refresh."""
