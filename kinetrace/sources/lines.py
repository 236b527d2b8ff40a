"""Read text files into a DataFrame with ``file_name``, 1-based ``line_no`` and ``line_text`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from kinetrace.operators.skew import attach
from kinetrace.schemas import LINE_SCHEMA
from kinetrace.sources.storage import (
    ZSTD_OPTIONS,
    copy_missing_files,
    new_scratch_path,
    materialize,
)
from kinetrace.sources.tables import Paths

TRACK_FILE_PATTERN = "*tracks.csv"

# Spark skips files whose names start with "_" or ".", so they are read from copies with this prefix.
_VISIBLE_COPY_PREFIX = "shown-copy-of-"

_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_"})


def read_lines(
    spark: SparkSession, paths: Paths, pattern: str = TRACK_FILE_PATTERN
) -> DataFrame:
    """Read lines from files whose names match ``pattern``, which supports ``*`` and ``?`` wildcards.

    ``paths`` is a directory, a list of files, or a ``.parquet`` table that already contains a directory's lines.
    Files are identified by name, so names must be unique.
    """
    if isinstance(paths, str) and paths.endswith(".parquet"):
        return filter_by_file_name(
            spark.read.schema(LINE_SCHEMA).parquet(paths), pattern
        )
    paths, staging_dir = (
        [paths] if isinstance(paths, str) else list(paths)
    ), new_scratch_path(spark, "hidden-files")
    if [path for path in paths if copy_hidden_files(spark, path, pattern, staging_dir)]:
        paths.append(staging_dir)
    text_df = spark.read.text(paths, pathGlobFilter=glob_with_visible_copies(pattern))
    files_df = _list_input_files(text_df).select(plain_name(col("value")))
    duplicate = files_df.groupBy("file_name").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"several files share the name {duplicate.file_name}")
    return add_line_numbers(with_file_metadata(text_df), files_df)


def filter_by_file_name(lines_df: DataFrame, pattern: str) -> DataFrame:
    """Keep lines whose file name matches the case-sensitive glob ``pattern``."""
    return lines_df.filter(col("file_name").like(pattern.translate(_GLOB_TO_LIKE)))


def copy_hidden_files(
    spark: SparkSession, path: str, pattern: str, staging_dir: str
) -> bool:
    """Copy matching hidden files from ``path`` to ``staging_dir`` so Spark can read them. Return whether any exist."""
    if path.rstrip("/").rpartition("/")[2].startswith(
        ("_", ".")
    ) and copy_missing_files(spark, path, staging_dir, _VISIBLE_COPY_PREFIX):
        return True
    hidden_glob = {
        "*": f"[._]{pattern}",
        "?": f"[._]{pattern[1:]}",
        "_": pattern,
        ".": pattern,
    }.get(pattern[:1])
    return hidden_glob is not None and copy_missing_files(
        spark, f"{path}/{hidden_glob}", staging_dir, _VISIBLE_COPY_PREFIX
    )


def glob_with_visible_copies(pattern: str) -> str:
    """Extend a glob pattern to also match the prefixed copies of hidden files."""
    return f"{{,{_VISIBLE_COPY_PREFIX}}}{pattern}"


def plain_path(url: Column) -> Column:
    """Strip the scheme and host from a file URL and percent-decode the path."""
    return url_decode(
        replace(regexp_replace(url, r"^\w+:(//[^/]*)?", ""), lit("+"), lit("%2B"))
    )


def plain_name(url: Column) -> Column:
    """Extract the original file name from a URL, removing the prefix added to copies of hidden files."""
    return regexp_extract(
        plain_path(url), f"/(?:{_VISIBLE_COPY_PREFIX}(?=[._]))?([^/]*)$", 1
    ).alias("file_name")


def with_file_metadata(text_df: DataFrame, extract_name=plain_name) -> DataFrame:
    """Add the file name and input split offset to each row of a batch or streaming text scan."""
    file_name = extract_name(col("_metadata.file_path"))
    split_start = col("_metadata.file_block_start")
    return text_df.select(
        file_name.alias("file_name"),
        split_start.alias("split_start"),
        col("value").alias("line_text"),
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the URLs of all input files, including empty ones, reusing the JVM's existing file listing."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(
            urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )


def add_line_numbers(scanned_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a fresh text scan, without sorting the lines or using whole-file reads.

    Lines within an input split are scanned in order, so they only need offsetting by the earlier splits' line count.
    Files in ``files_df`` with no lines get one empty placeholder line so they still appear in the output.
    """
    lines_df = materialize(
        scanned_df.withColumn("scan_no", monotonically_increasing_id()),
        "lines",
        ZSTD_OPTIONS,
    )
    split_key = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(split_key).agg(
        count("*").alias("n_lines"), F.max("scan_no").alias("last_scan_no")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = materialize(
        splits_df.select(
            *split_key, (last_line_no - col("last_scan_no")).alias("shift")
        ),
        "splits",
    )

    line_no = (col("scan_no") + col("shift")).alias("line_no")
    numbered_df = attach(lines_df, offsets_df, split_key).select(
        "file_name", line_no, "line_text"
    )
    placeholders_df = files_df.select(
        "file_name", lit(1).alias("line_no"), lit("").alias("line_text")
    )
    return numbered_df.unionByName(
        placeholders_df.join(offsets_df, "file_name", "left_anti")
    )
