"""Coverage analysis and placement planning for hospitals and ambulances."""
