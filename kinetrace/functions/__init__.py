"""Column expressions. None of these functions triggers a Spark job."""
