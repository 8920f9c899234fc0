"""Readers and writers: count XML, candidate CSV, GeoPackage, staging and stored tables."""
