"""DataFrame transformations: flattening, marts, reports and data quality checks."""
