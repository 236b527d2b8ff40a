"""Validate and load delivered CSV recordings, parsing each file using its own header.

Files may have reordered, missing or unknown columns, or be corrupt. Each file is either loaded
in full or rejected. Processing is line-based, so a large file can be split across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kinetrace.functions import text
from kinetrace.operators.skew import attach
from kinetrace.schemas import URBAN_SCHEMA, header_name
from kinetrace.sources.storage import materialize

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
MISSING_FEATURE = "missing_feature"


@dataclass(frozen=True)
class FileValidationRules:
    """Schema and validation rules for CSV files.

    The header must contain the ``required`` columns, and an otherwise valid file must also contain ``features``.
    ``strict`` mode requires camelCase column names, plainly formatted numbers and no missing integers. Non-strict
    mode also accepts the schema's column names, blank values and any value that Spark can parse.
    """

    schema: StructType
    required: Sequence[str]
    features: Sequence[str] = ()
    strict: bool = False


RECORDING_RULES = FileValidationRules(
    URBAN_SCHEMA,
    ("recording_id", "track_id", "frame", "track_lifetime", "heading"),
    strict=True,
)

REQUIRED_HEADERS = tuple(map(header_name, RECORDING_RULES.required))


@dataclass(frozen=True)
class ValidatedDelivery:
    """Validation results for a set of files.

    ``verdicts`` has one row per file, with its ``status``, ``n_records`` and ``first_bad_line``.
    ``records`` has the typed rows from valid files, tagged with their source file and line number.
    """

    verdicts: DataFrame
    records: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """Validation results for the rejected files."""
        return self.verdicts.filter(col("status") != OK)


def load_delivery(
    lines_df: DataFrame,
    rules: FileValidationRules = RECORDING_RULES,
    *,
    tagged: bool = True
) -> ValidatedDelivery:
    """Validate each file in ``lines_df`` and parse the valid ones, resolving columns by name.

    If ``tagged`` is false, the records contain only the schema columns, without source file metadata.
    """
    headers_df = _parse_headers(lines_df, rules)
    validation_df = materialize(
        _validate_files(lines_df, headers_df, rules), "verdicts"
    )
    valid_records_df = _split_records(
        lines_df, validation_df.filter(col("status") == OK)
    )
    metadata_columns = (
        ["file_name", "line_no", substring_index("file_name", ".", 1).alias("file_id")]
        if tagged
        else []
    )
    typed_columns = [
        _cast_field(field, _get_raw_field(index)).alias(field.name)
        for index, field in enumerate(rules.schema)
    ]
    return ValidatedDelivery(
        validation_df.select("file_name", "status", "n_records", "first_bad_line"),
        valid_records_df.select(*metadata_columns, *typed_columns),
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest data type and count missing values for each column of each file."""
    headers_df = _parse_headers(lines_df, RECORDING_RULES)
    padding = array_repeat(lit(""), col("n_fields") - size("fields"))
    aligned_fields = F.slice(concat("fields", padding), 1, col("n_fields"))
    values_df = _split_records(lines_df, headers_df).select(
        "file_name", posexplode(aligned_fields).alias("place", "field")
    )
    field = col("field")
    inferred_type = when(bool_and(text.is_integer(field)), "bigint").when(
        bool_and(text.is_measure(field)), "double"
    )
    n_missing = count_if(text.is_blank(field))
    column_stats_df = values_df.groupBy("file_name", "place").agg(
        inferred_type.alias("kind"), n_missing.alias("n_missing")
    )
    columns_df = headers_df.select(
        "file_name", posexplode("header").alias("place", "column_name")
    )
    return columns_df.join(column_stats_df, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce("kind", lit("string")).alias("inferred_type"),
        coalesce("n_missing", lit(0)).alias("n_missing"),
    )


def _parse_headers(lines_df: DataFrame, rules: FileValidationRules) -> DataFrame:
    """Parse each file's first non-empty line as its ``header``, storing each schema column's index in ``places``."""

    def find_header_index(name: str) -> Column:
        aliases = [header_name(name), header_name(name) if rules.strict else name]
        return (
            greatest(*(array_position("header", alias) for alias in aliases)).cast(
                "int"
            )
            - 1
        )

    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min(non_empty_line_no).alias("header_line"),
        min_by("line_text", non_empty_line_no).alias("header"),
    )
    header_indices = array(list(map(find_header_index, rules.schema.names)))
    headers_df = first_lines_df.withColumn("header", text.csv_fields(col("header")))
    return materialize(
        headers_df.withColumns({"n_fields": size("header"), "places": header_indices}),
        "layouts",
    )


def _split_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split the non-empty lines after each file's header into ``fields``."""
    lookup_df = headers_df.select("file_name", "header_line", "n_fields", "places")
    records_df = attach(
        lines_df.filter(col("line_text") != ""), lookup_df, ["file_name"]
    )
    records_df = records_df.filter(col("line_no") > col("header_line"))
    return records_df.withColumn("fields", text.csv_fields(col("line_text")))


def _get_raw_field(schema_index: int) -> Column:
    return get("fields", col("places")[schema_index])


def _cast_field(field: StructField, raw_value: Column) -> Column:
    if isinstance(field.dataType, IntegralType):
        return text.parse_whole_number(raw_value).try_cast(field.dataType)
    if field.dataType == StringType():
        return raw_value
    return when(~text.is_blank(raw_value), raw_value.try_cast(field.dataType))


def _is_valid_field(field: StructField, raw_value: Column, strict: bool) -> Column:
    if isinstance(field.dataType, IntegralType):
        is_integer = text.is_whole_number(
            raw_value, bits=64 if field.dataType == LongType() else 32
        )
        return is_integer if strict else is_integer | text.is_blank(raw_value)
    return (
        text.is_measure(raw_value)
        if strict
        else text.is_blank(raw_value) | raw_value.try_cast(field.dataType).isNotNull()
    )


def _validate_files(
    lines_df: DataFrame, headers_df: DataFrame, rules: FileValidationRules
) -> DataFrame:
    def has_columns(names: Sequence[str]) -> Column:
        return reduce(
            and_,
            [col("places")[rules.schema.names.index(name)] >= 0 for name in names],
            lit(True),
        )

    field_checks = [
        _is_valid_field(field, _get_raw_field(index), rules.strict)
        for index, field in enumerate(rules.schema)
    ]
    is_valid_record = reduce(and_, field_checks, size("fields") <= col("n_fields"))
    file_stats_df = (
        _split_records(lines_df, headers_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_records"),
            F.min(when(~is_valid_record, col("line_no"))).alias("first_bad_line"),
        )
    )
    status = (
        when(col("header_line").isNull(), EMPTY)
        .when(
            ~has_columns(rules.required)
            | (size(array_distinct("header")) < col("n_fields")),
            BAD_HEADER,
        )
        .when(col("first_bad_line").isNotNull(), BAD_RECORD)
        .when(~has_columns(rules.features), MISSING_FEATURE)
        .otherwise(OK)
    )
    validation_df = (
        headers_df.join(file_stats_df, "file_name", "left")
        .withColumn("status", status)
        .na.fill({"n_records": 0})
    )
    first_bad_line = when(col("status") == BAD_RECORD, col("first_bad_line"))
    return validation_df.withColumn("first_bad_line", first_bad_line).drop("header")
