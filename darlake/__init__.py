"""Property-listing analytics on Spark: ETL from stored pages to a warehouse, reports and price models."""
