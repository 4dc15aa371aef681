"""Road network jobs: extraction, GeoJSON export, routable graph and driving times."""
