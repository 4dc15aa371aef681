"""Daily warehouse build and data quality checks."""
