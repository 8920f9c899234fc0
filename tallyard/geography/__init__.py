"""Geospatial analysis of election results, geocoded by polling station postcode."""
