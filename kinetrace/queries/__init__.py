"""Predefined queries over a data directory that contains the standard tables as ``<name>.parquet``.

Each query takes a SparkSession and that directory and returns a DataFrame; any job output is written
to a new scratch directory. The ``*_SQL`` constant next to a query is the equivalent DuckDB SQL over
views of the same tables, which the tests use as the reference for the query's result.
"""

QUERY_MODULES = (
    "deliveries",
    "evaluation",
    "features",
    "frames",
    "highway",
    "live",
    "profiling",
    "stops",
    "turn_models",
    "turns",
)
