"""Hospitals: the ICU estimate, the hospital table, the provider feed and the registry."""
