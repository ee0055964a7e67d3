"""Composed jobs: ingest, refine, and the runners that read a data folder."""
