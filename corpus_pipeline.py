"""Five-stage pipeline from raw documents to training tokens, with each stage's output materialized as Parquet.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name, and empty input yields empty output. Null and empty texts pass
every filter and produce zero tokens. The second stage removes duplicate rows and rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.llm.decontamination import find_contamination
from kinetrace.llm.jaccard.join import drop_near_duplicates
from kinetrace.llm.queries import RANKS_FILE, table, token_digests, load_training_labels
from kinetrace.llm.relations import exclude_ids
from kinetrace.llm.repeats.removal import trim_repeats
from kinetrace.llm.tokens.bpe import round_trip
from kinetrace.llm.tokens.pieces import get_vocabulary_path
from kinetrace.llm.toxicity.model import drop_toxic
from kinetrace.llm.toxicity.training import fit_toxicity
from kinetrace.sources.storage import materialize, stored_result

# Low enough to catch a duplicated passage of just over 50 words, which is typically 300 to 350 bytes.
MIN_PASSAGE_BYTES = 250


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(
            table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
        ),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least ``MIN_PASSAGE_BYTES`` bytes and drop documents that become empty."""
    return trim_repeats(docs, min_bytes=MIN_PASSAGE_BYTES)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the benchmark table in ``sf_dir``."""

    def find_contaminated_ids() -> DataFrame:
        return (
            find_contamination(docs, table(spark, sf_dir, "benchmark"))
            .filter(col("n_hit") > 0)
            .select("doc_id")
        )

    return exclude_ids(
        docs, stored_result(spark, "contaminated", find_contaminated_ids)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``packed_ids`` and token count, plus digests of the token ids and decoded text."""
    return round_trip(docs, get_vocabulary_path(RANKS_FILE)).select(
        "doc_id", "n_tokens", *token_digests(), "packed_ids"
    )


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("jaccard_join", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", reject_contaminated),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
