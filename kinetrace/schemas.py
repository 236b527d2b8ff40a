"""Column groups and schemas of the input tables. Units are metres, seconds and degrees."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRACK_KEY = ("recording_id", "track_id")
FRAME_KEY = (*TRACK_KEY, "frame")
ARRIVAL_ORDER = ("received_at", "message_id")

URBAN_MOTION = (
    "x_center",
    "y_center",
    "x_velocity",
    "y_velocity",
    "x_acceleration",
    "y_acceleration",
    "lon_velocity",
    "lat_velocity",
    "lon_acceleration",
    "lat_acceleration",
)
URBAN_MEASURES = ("heading", *URBAN_MOTION)

HIGHWAY_RATES = ("x_velocity", "y_velocity", "x_acceleration", "y_acceleration")
HIGHWAY_MOTION = ("x", "y", *HIGHWAY_RATES)
HIGHWAY_SURROUNDINGS = (
    "front_sight_distance",
    "back_sight_distance",
    "dhw",
    "thw",
    "ttc",
    "preceding_x_velocity",
)
NEIGHBOUR_IDS = (
    "preceding_id",
    "following_id",
    "left_preceding_id",
    "left_alongside_id",
    "left_following_id",
    "right_preceding_id",
    "right_alongside_id",
    "right_following_id",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_URBAN_INTEGER_FIELDS = _fields(LongType(), *TRACK_KEY) + _fields(
    IntegerType(), "frame", "track_lifetime"
)
_TURN_LABEL_FIELDS = _fields(StringType(), "turn_label") + _fields(
    IntegerType(), "turn_binary"
)

URBAN_SCHEMA = StructType(
    _URBAN_INTEGER_FIELDS + _fields(DoubleType(), *URBAN_MEASURES)
)

# Output schema of the turn-labelling job.
LABELLED_SCHEMA = StructType(
    URBAN_SCHEMA.fields + _fields(DoubleType(), "heading_change") + _TURN_LABEL_FIELDS
)

# Raw text of the input files, one row per line.
_LINE_KEY = _fields(StringType(), "file_name") + _fields(LongType(), "line_no")
LINE_SCHEMA = StructType(_LINE_KEY + _fields(StringType(), "line_text"))

# Output schema of the import job.
IMPORTED_SCHEMA = StructType(
    _LINE_KEY
    + _fields(StringType(), "file_id")
    + _URBAN_INTEGER_FIELDS
    + _fields(FloatType(), *URBAN_MEASURES, "heading_change")
    + _TURN_LABEL_FIELDS
    + _fields(StringType(), "split")
)

HIGHWAY_SCHEMA = StructType(
    _fields(LongType(), *TRACK_KEY)
    + _fields(IntegerType(), "frame")
    + _fields(
        DoubleType(),
        "x",
        "y",
        "width",
        "height",
        *HIGHWAY_RATES,
        *HIGHWAY_SURROUNDINGS,
        *NEIGHBOUR_IDS
    )
    + _fields(LongType(), "lane_id")
)

ANNOTATION_SCHEMA = StructType(
    _fields(LongType(), "recording_id")
    + _fields(StringType(), "track_ids")
    + _fields(IntegerType(), "initial_frame", "ending_frame")
)

LIVE_SCHEMA = StructType(
    _fields(LongType(), "message_id")
    + _fields(TimestampType(), "received_at")
    + URBAN_SCHEMA.fields
)

_SAMPLE_FIELDS = (
    _fields(LongType(), "sample_id")
    + _fields(StringType(), "model_name")
    + _fields(IntegerType(), "true_label")
)
BINARY_SCORE_SCHEMA = StructType(_SAMPLE_FIELDS + _fields(DoubleType(), "score"))
CLASS_SCORE_SCHEMA = StructType(
    _SAMPLE_FIELDS + _fields(ArrayType(DoubleType()), "probabilities")
)


def header_name(column: str) -> str:
    """Convert a column name to the camelCase used in recording headers, e.g. ``x_center`` to ``xCenter``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
