"""Readers and writers: tables, CSV, GeoJSON, map extracts, message topics and databases."""
