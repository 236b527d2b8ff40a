"""Small synthetic versions of the standard tables, populated with edge-case rows."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from kinetrace import schemas
from tests.support import write_parquet_rows

HEADER = "recordingId,trackId,frame,trackLifetime,heading"

# Synthetic input files, most of them intentionally malformed.
DELIVERED_FILES = {
    "01_tracks.csv": [
        f"{HEADER},xCenter",
        "1,1,0,0,10,1.5",
        "",
        "1,1,1,1,25,-inf",
        "1,1,1,1,25,-inf",
        "1,2,3.0,0,NaN",
    ],
    "02.again_tracks.csv": [
        'note,heading,frame,"trackId",trackLifetime,recordingId',
        '"a, ""b""",1e1,7,"1",0,2',
    ],
    "03_tracks.csv": [""],
    "04_tracks.csv": ["", HEADER],
    "05_tracks.csv": [f"{HEADER},heading", "5,1,0,0,0,0"],
    "06_tracks.csv": [HEADER.replace(",", ";"), "6;1;0;0;0"],
    "07_tracks.csv": [HEADER, "7,1,0,0,0", "7,1,1,1,north", "7,1,2,2,0,0"],
    "08_tracks.csv": [HEADER, "8,1,2147483648,0,0"],
    "09_tracks.csv": [HEADER, "9,1,0,0,0", HEADER],
    "10 +%_tracks.csv": [
        HEADER,
        *[
            f"10,9007199254740993,{frame},{frame},{frame * 7 % 40}"
            for frame in range(90)
        ],
    ],
    "11_TRACKS.csv": [HEADER, "11,1,0,0,0"],
    "notes.txt": ["not a recording"],
}


def _random_measure(random: Random, scale: float) -> float | None:
    if random.random() < 0.08:
        return random.choice([None, nan, inf, -inf])
    return round(random.gauss(0, scale) * random.choice([1] * 20 + [40]) * 16) / 16


def _generate_urban_track(
    random: Random, recording_id: int, track_id: int, frames: list[int]
) -> list[dict]:
    """Generate the rows of one urban track. ``lat_velocity`` is constant and ``lat_acceleration`` is always null."""
    rows = []
    heading = random.choice([2.0, 180.0, 355.0])
    for lifetime, frame in enumerate(frames):
        heading = (
            heading + random.choice([0, 0, 0.25, -1, 2, 6, 10, -10, 10.25, -35])
        ) % 360
        row = {name: _random_measure(random, 5) for name in schemas.URBAN_MOTION}
        row |= {
            "recording_id": recording_id,
            "track_id": track_id,
            "frame": frame,
            "lat_velocity": 0.25,
        }
        row["heading"] = random.choice([heading] * 20 + [None, nan, inf])
        rows.append(
            row
            | {
                "track_lifetime": random.choice([lifetime] * 20 + [None]),
                "lat_acceleration": None,
            }
        )
    return rows


def urban_tracks(random: Random) -> list[dict]:
    rows = _generate_urban_track(random, 1, 99, [-(2**31), 0, 2**31 - 1])
    rows += _generate_urban_track(
        random, 1, 100, sorted(random.sample(range(-100, 300), 170))
    )
    for recording_id in (-15, 1, 2, 10, 2**40 + 1):
        for track_id, length in enumerate((1, 2, 9, 10, 13, 14, 31)):
            rows += _generate_urban_track(
                random, recording_id, track_id, sorted(random.sample(range(40), length))
            )
    return rows + random.sample(rows, 30) + rows[-1:] * 120


def stop_annotations(_: Random) -> list[dict]:
    spans = [
        (1, "100", -50, 20),
        (1, "100, 100,", 0, 5),
        (1, " 0100 ,3", 15, 90),
        (1, "99", 1, 2**31 - 1),
        (2, "4, 5, 6, 777", 0, 30),
        (2, "4, 5, 6, 777", 0, 30),
        (2, "3", 30, 0),
        (2, "3", None, 40),
        (10, "n/a, 4; 5, 2.0, 3，4, -3, 6", 0, 12),
        (10, "", 0, 40),
        (10, None, 0, 40),
        (2**40 + 1, "6,1234567890123456789", 10, 40),
        (3, "1", 0, 40),
    ]
    return [dict(zip(schemas.ANNOTATION_SCHEMA.names, span)) for span in spans]


def highway_tracks(random: Random) -> list[dict]:
    lane_sequences = [
        (3, 2),
        (2, 3),
        (6, 5),
        (5, 6),
        (2, 3, 2),
        (5, 5),
        (None,),
        (None, 2, 1, None),
        (1, 2, 3) * 20,
    ]
    rows = []
    for recording_id, id_step in ((1, 1), (2, 3), (4, 1)):
        for track_index, lanes in enumerate(lane_sequences):
            for frame, lane_id in enumerate(lanes):
                row = {
                    name: _random_measure(random, 30)
                    for name in schemas.HIGHWAY_SCHEMA.names
                }
                key = {
                    "recording_id": recording_id,
                    "track_id": 1 + track_index * id_step,
                    "frame": 2 * frame,
                }
                rows.append(
                    row
                    | key
                    | {"lane_id": lane_id, "following_id": 1e19, "y_acceleration": 0.0}
                )
    conflicting_rows = [
        row | {"x": -1000.0, "lane_id": 7} for row in random.sample(rows, 12)
    ]
    rows_with_nulls = [row | {"y_acceleration": None} for row in rows[:5]]
    valid_row = dict.fromkeys(schemas.HIGHWAY_SCHEMA.names, 1) | {"recording_id": 9}
    return [*rows, *conflicting_rows, *rows_with_nulls, *rows[:1] * 60, valid_row]


def track_file_lines(_: Random) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in DELIVERED_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]


def live_frames(random: Random) -> list[dict]:
    """Generate stream messages that span midnight, many with identical arrival timestamps."""
    tracks = (
        (1, 1, 110),
        (1, 2, 25),
        (1, 70, 12),
        (2, 1, 30),
        (2, -1, 4),
        (2, 2**62 + 1, 15),
    )
    frames = [
        row
        for *key, length in tracks
        for row in _generate_urban_track(
            random, *key, list(range(0, 120, 120 // length))
        )
    ]
    corrections = [
        row | {"heading": random.choice([None, 77.0])}
        for row in random.sample(frames, 25)
    ]
    null_key_rows = [frames[0] | {name: None} for name in schemas.FRAME_KEY]
    start_time = datetime(2031, 3, 1, 23, 59, 45, tzinfo=UTC)
    messages = [*frames, *corrections, *null_key_rows]
    delays = [
        (row["frame"] or 0) // 4 + random.choice([0] * 12 + [9]) for row in messages
    ]
    return [
        row
        | {
            "message_id": message_id,
            "received_at": start_time + timedelta(seconds=delay),
        }
        for message_id, (row, delay) in enumerate(zip(messages, delays))
    ]


def binary_scores(random: Random) -> list[dict]:
    samplers = {
        "fair": lambda: (
            random.choice([0, 1, None, 2]),
            random.choice([random.random()] * 9 + [None, nan, -1.0]),
        ),
        "Fair": lambda: (random.choice([0, 1]), random.choice([0.0, 0.25, 0.5, 1.0])),
        "constant": lambda: (random.choice([0, 1]), 0.5),
        "no positives": lambda: (0, random.random() / 2),
        "failed": lambda: (1, -1.0),
    }
    rows = [
        (sample_id, name, *sampler())
        for name, sampler in samplers.items()
        for sample_id in range(150)
    ]
    return [
        dict(zip(schemas.BINARY_SCORE_SCHEMA.names, row)) for row in rows + rows[::7]
    ]


def class_scores(random: Random) -> list[dict]:
    score_vectors = [
        [0.5, 0.5],
        [1.0, 0.0],
        [0.2, 0.7, 0.1],
        [0.4, 0.2, 0.4],
        [0.6, 0.6],
        [],
        None,
        [0.5, None],
        [nan, 1.0],
    ]
    rows = [
        (n, name, random.choice([0, 1, 2, -1, None]), random.choice(score_vectors))
        for name in "ab"
        for n in range(80)
    ]
    return [
        dict(zip(schemas.CLASS_SCORE_SCHEMA.names, row)) for row in rows + rows[::7]
    ]


def write_all_tables(output_dir: Path, empty: bool = False) -> str:
    """Write each table to Parquet in random row order and return the output directory."""
    schema_by_generator = {
        urban_tracks: schemas.URBAN_SCHEMA,
        stop_annotations: schemas.ANNOTATION_SCHEMA,
        highway_tracks: schemas.HIGHWAY_SCHEMA,
        track_file_lines: schemas.LINE_SCHEMA,
        live_frames: schemas.LIVE_SCHEMA,
        binary_scores: schemas.BINARY_SCORE_SCHEMA,
        class_scores: schemas.CLASS_SCORE_SCHEMA,
    }
    for generate_rows, schema in schema_by_generator.items():
        random = Random(1)
        rows = [] if empty else generate_rows(random)
        write_parquet_rows(
            output_dir / f"{generate_rows.__name__}.parquet",
            random.sample(rows, len(rows)),
            schema,
        )
    return str(output_dir)
