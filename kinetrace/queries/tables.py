"""Paths and readers for the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.schemas import HIGHWAY_SCHEMA, URBAN_SCHEMA
from kinetrace.sources.tables import (
    read_highway_tracks,
    read_stop_annotations,
    read_urban_tracks,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def urban_path(data_dir: str) -> str:
    """Return the path of the urban tracks table."""
    return table_path(data_dir, "urban_tracks")


def urban_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the urban tracks table."""
    return read_urban_tracks(spark, urban_path(data_dir), URBAN_SCHEMA.names)


def highway_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the highway tracks table."""
    return read_highway_tracks(
        spark, table_path(data_dir, "highway_tracks"), HIGHWAY_SCHEMA.names
    )


def stop_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually annotated pedestrian stops."""
    return read_stop_annotations(spark, table_path(data_dir, "stop_annotations"))
