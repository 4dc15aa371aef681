"""Incidents: topic parsing, the cleaned incident table, replay, and spatial and temporal analysis."""
