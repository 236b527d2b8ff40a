"""Helpers for comparing results and building small test tables."""

import io
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinetrace.operators.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from kinetrace.schemas import URBAN_SCHEMA


def get_data_folder(name: str) -> str:
    """Return the path to a shared test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by rounded floats, so floating-point error does not reorder rows."""
    exact_cols = {
        f.name: table[f.name]
        for f in table.schema
        if not (pa.types.is_floating(f.type) or f.type.num_fields)
    }
    rounded_cols = {
        f.name: pc.round(table[f.name].cast("double"), 5)
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"the lengths of {name} differ"
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), tolerance, tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected), f"the values of {name} differ"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    # Casting is safe: Arrow raises if a cast would change an integer's value.
    expected_cast = pa.table(
        {f.name: expected[f.name].cast(_normalize_type(f.type)) for f in actual.schema}
    )
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected_cast)
    for name in actual.column_names:
        _assert_same_values(name, actual_sorted[name], expected_sorted[name], tolerance)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return (
        pa.list_(_normalize_type(data_type.value_type))
        if pa.types.is_list(data_type)
        else data_type
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def force_large_data_paths(spark: SparkSession, group_rows: int = 40):
    """Lower thresholds so small tables exercise the code paths for hot keys, large lookups and many ranges."""
    thresholds = {
        GROUP_ROWS_SETTING: group_rows,
        BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(
        spark, thresholds | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write each file's lines without a trailing newline and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text("\n".join(lines))
    return str(output_dir)


def build_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_parquet_rows(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(rows, schema), path)
    return str(path)


def track(track_id: int = 1, recording_id: int = 1, **columns: Sequence) -> list[dict]:
    """Build one track's rows from column values. Frames are numbered from 0 by default."""
    columns = {"frame": range(len(next(iter(columns.values()))))} | columns
    key = {"recording_id": recording_id, "track_id": track_id}
    return [
        key | dict(zip(columns, values))
        for values in zip(*columns.values(), strict=True)
    ]


def frames(
    spark: SparkSession, *tracks: list[dict], schema: StructType = URBAN_SCHEMA
) -> DataFrame:
    """Build a DataFrame from the tracks, reversing the rows to expose any dependence on input order."""
    return spark.createDataFrame(
        build_arrow_table(reversed(sum(tracks, [])), schema), schema
    )


def column(
    df: DataFrame,
    name: str,
    order_by: Sequence[str] = ("recording_id", "track_id", "frame"),
) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [row[0] for row in df.orderBy(*order_by).select(name).collect()]


def compute_roc_auc(scored_pdf: pd.DataFrame) -> float:
    """Compute ROC AUC from the score ranks."""
    is_positive = (scored_pdf["label"] == 1).to_numpy()
    ranks = scored_pdf["score"].rank().to_numpy()
    return (
        (ranks[is_positive].sum() - np.arange(1, is_positive.sum() + 1).sum())
        / is_positive.sum()
        / (~is_positive).sum()
    )


def reference_detector_scores(data_dir: str, windows: Sequence) -> np.ndarray:
    """Compute reference turn detector scores with the standard LSTM equations, treating null inputs as 0."""
    tensors = (
        pq.read_table(f"{data_dir}/turn_model_weights.parquet")
        .to_pandas()
        .groupby("tensor_name")
    )
    w = {
        name: entries.pivot(
            index="row_no", columns="col_no", values="weight"
        ).to_numpy()
        for name, entries in tensors
    }

    def sigmoid(values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(values, -700, 700)))

    hidden = cell = np.zeros((len(windows), 32))
    for x_t in np.nan_to_num(np.array(windows, float)).transpose(1, 0, 2):
        i, f, g, o = np.hsplit(
            x_t @ w["lstm_kernel"] + hidden @ w["lstm_recurrent"] + w["lstm_bias"], 4
        )
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
    return sigmoid(
        np.maximum(0, hidden @ w["dense_kernel"] + w["dense_bias"]) @ w["out_kernel"]
        + w["out_bias"]
    )[:, 0]
