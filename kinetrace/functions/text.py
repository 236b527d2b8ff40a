"""Column expressions for parsing CSV lines and validating numeric fields.

Spark's CSV reader applies a single schema to all files and accepts values such as ``1d`` or
`` 3`` as numbers. Per-file validation needs the raw field values instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)'
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = "(?:[eE][+-]?[0-9]++)"
_DECIMAL = f"{_MANTISSA}{_EXPONENT}?"
_ZERO = f"[-+.0]+{_EXPONENT}?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields. Quoted fields may contain commas and escape quotes as ``""``."""

    def unquote(field: Column) -> Column:
        content = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
        suffix = substr(field, length(content) + 3)
        return when(
            field.startswith('"'), concat(regexp_replace(content, '""', '"'), suffix)
        ).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD)), unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def is_blank(text: Column) -> Column:
    """Return true if the field is null, empty or ``NaN``."""
    return text.isNull() | text.isin("", "NaN")


def is_measure(text: Column) -> Column:
    """Return true if the field is blank, ``inf``, ``-inf`` or a decimal number in ASCII digits."""
    return coalesce(_full_match(text, f"{_DECIMAL}|-?inf|NaN|"), lit(True))


def is_integer(text: Column) -> Column:
    """Return true if the field is an optionally signed ASCII integer that fits in 64 bits."""
    return _full_match(text, "[+-]?[0-9]+") & text.try_cast("bigint").isNotNull()


def is_whole_number(text: Column, bits: int) -> Column:
    """Return true for integral values such as ``3``, ``3.0`` or ``0.3e1`` that fit in a signed ``bits``-bit integer."""
    value = text.try_cast("decimal(38,18)")
    # The last condition rejects tiny fractions that underflow to zero in the decimal cast.
    is_valid = (
        (value % 1 == 0)
        & value.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
        & ((value != 0) | _full_match(text, _ZERO))
    )
    return (
        when(_full_match(text, r"[+-]?[0-9]{1,9}+(?:\.0*)?"), True)
        .when(
            _full_match(text, rf"[+-]?[0-9]*+(?:\.0*)?|{_MANTISSA}{_EXPONENT}"),
            coalesce(is_valid, lit(False)),
        )
        .otherwise(False)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a field that has been validated with ``is_whole_number``."""
    return text.try_cast("decimal(38,0)")


def parse_track_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits with optional surrounding spaces. Return null for any other input."""
    return when(_full_match(text, " *[0-9]{1,18} *"), trim(text).try_cast("bigint"))
