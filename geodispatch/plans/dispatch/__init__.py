"""Hospital selection for incidents, and analyses of the resulting decisions."""
