"""Ambulance fleet analytics based on GPS fixes."""
