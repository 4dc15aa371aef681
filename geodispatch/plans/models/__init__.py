"""Models trained on historical incidents and trips."""
