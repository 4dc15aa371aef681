"""Bed availability jobs built on the ICU change data capture (CDC) feed."""
