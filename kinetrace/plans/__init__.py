"""End-to-end batch jobs. Each takes a SparkSession and paths, and writes under its output directory."""
