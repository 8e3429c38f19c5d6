"""End-to-end plans that chain operators: analysis bundles, reports, collection."""
