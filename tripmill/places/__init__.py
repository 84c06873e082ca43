"""Geospatial trip analysis: zones, hotspots, waiting points and the zone network."""
