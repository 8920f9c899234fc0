"""Ingest delivered count files into the staging area as vote rows."""
