"""Classification, regression and clustering of the catalog with Spark ML."""
