"""Scratch tables in the cluster's shared directory, and file system utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for large scratch tables.
ZSTD_OPTIONS = {"compression": "zstd"}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy_missing_files(
    spark: SparkSession, pattern: str, target_dir: str, prefix: str
) -> bool:
    """Copy matching files to ``target_dir`` under prefixed names, skipping existing copies. Return whether any matched.

    Each copy is written to a temporary file and renamed once complete.
    """
    src_fs, glob_path = _get_fs_and_path(spark, pattern)
    files = [
        status.getPath()
        for status in src_fs.globStatus(glob_path) or ()
        if status.isFile()
    ]
    for file in files:
        dst_fs, dst_path = _get_fs_and_path(
            spark, f"{target_dir}/{prefix}{file.getName()}"
        )
        if not dst_fs.exists(dst_path):
            temp_path = _get_fs_and_path(spark, f"{target_dir}/.{uuid.uuid4().hex}")[1]
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                src_fs, file, dst_fs, temp_path, False, src_fs.getConf()
            )
            if not dst_fs.rename(temp_path, dst_path):
                raise OSError(f"could not copy {file.toString()} to {target_dir}")
    return bool(files)


def replace_table_atomically(rows: DataFrame, table_path: str) -> None:
    """Replace a small table with a single file rename, so readers never see it missing or partially written."""
    spark = rows.sparkSession
    staging_path = f"{table_path}-pending"
    rows.coalesce(1).write.parquet(staging_path, mode="overwrite")
    make_folder(spark, table_path)
    fs, target_file = _get_fs_and_path(spark, f"{table_path}/current.parquet")
    staged_file = fs.globStatus(
        _get_fs_and_path(spark, f"{staging_path}/*.parquet")[1]
    )[0].getPath()
    # Bypass local checksum files, which cannot be renamed atomically with the data file.
    raw_fs = fs.getRawFileSystem() if fs.getScheme() == "file" else fs
    if not raw_fs.rename(staged_file, target_file):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(staged_file, target_file, rename_options)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="kinetrace-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the active scratch scope or the checkpoint directory."""
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/kinetrace-{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch tables in a new directory and delete it on exit.

    DataFrames backed by these tables are invalid after the block exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    make_folder(spark, scope_dir)
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given writer options and read it back.

    Unlike a cache, the table survives executor loss, allows column pruning in
    later reads, and gives the optimizer accurate size statistics.
    """
    return materialize_steps(rows, (), name, options)


def materialize_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize ``rows`` and then each step's output, deleting each intermediate table once the next is written."""
    spark = rows.sparkSession

    def write_scratch_table(df: DataFrame) -> tuple[DataFrame, str]:
        path = new_scratch_path(spark, name)
        df.write.options(**options or {}).parquet(path)
        return spark.read.schema(df.schema).parquet(path), path

    rows, path = write_scratch_table(rows)
    for step in steps:
        fs, previous_path = _get_fs_and_path(spark, path)
        rows, path = write_scratch_table(step(rows))
        fs.delete(previous_path, True)
    return rows


def materialize_bucketed(
    rows: DataFrame, name: str, column: str, n_buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed, so windows and aggregations whose keys include ``column`` avoid a shuffle.

    Spark only reads bucketing metadata from the catalog. The entry is dropped immediately, leaving the files intact.
    """
    spark = rows.sparkSession
    table = f"kinetrace_{uuid.uuid4().hex}"
    rows.write.bucketBy(n_buckets, column).saveAsTable(
        table, "parquet", path=new_scratch_path(spark, name), **ZSTD_OPTIONS
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def stored_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
