"""Small corpora for the text operators. All their words and texts are made up for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "words spans start end size row key bytes shard slot host site score count token node root rest window "
    "fingerprint label toxic license verdict n_words ids"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "One two three four",
    "one  TWO\tthree\nfour",
    "Über ÜBER über İstanbul ǅ 語語語 🙂🙂 a b c d \x00 e\x1ff",
    "x " * 300,
    "line\nline\n\n\nline\r\n \n ",
    "it's <|endoftext|> they'll  1,000.5 ### $$$ <b>&",
)

_SYLLABLES = "ba ke lo mi nu pé ra sö ti vu wa zé".split()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text in which word 5-grams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near duplicate of ``text`` with random words replaced, repeated or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"typo{rng.randrange(5)}"], [words[index]] * 2, []]
        )
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a three-partition documents DataFrame with ``CLASHING_NAMES`` columns. IDs start at 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_texts_by_id(
    data_dir: str, table_name: str = "documents", key: str = "doc_id"
) -> dict[int, str]:
    """Read a table in ``data_dir`` as a mapping from ID to text."""
    return {
        row[key]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def write_data_folder(
    folder: Path, texts: Sequence, items: Sequence = (), toxic: Sequence = (), ids=None
) -> str:
    """Write the given documents, benchmark items and labels, plus an empty pages table, to ``folder``."""

    def make_sequential_ids(values: Sequence) -> pa.Array:
        return pa.array(range(len(values)), pa.int64())

    tables = {
        "documents": {
            "doc_id": (
                make_sequential_ids(texts) if ids is None else pa.array(ids, pa.int64())
            ),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.array(
                [(None, "a", "b", "a")[i % 4] for i in range(len(texts))], pa.string()
            ),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        },
        "benchmark": {
            "item_id": make_sequential_ids(items),
            "text": pa.array(items, pa.string()),
        },
        "labels": {
            "doc_id": make_sequential_ids(toxic),
            "toxic": pa.array(toxic, pa.int32()),
        },
        "pages": {
            "page_id": make_sequential_ids([]),
            "url": pa.nulls(0, pa.string()),
            "html": pa.nulls(0, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
