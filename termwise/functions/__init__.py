"""Column functions that implement business rules with built-in Spark expressions."""
