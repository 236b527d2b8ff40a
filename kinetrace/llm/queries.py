"""Queries that run each text operator on the full standard tables in a data directory, with their reference SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from kinetrace.llm.decontamination import find_contamination
from kinetrace.llm.jaccard.join import jaccard_join
from kinetrace.llm.licenses import scan_licenses
from kinetrace.llm.quality import apply_quality_rules
from kinetrace.llm.repeats.removal import (
    MIN_PASSAGE_BYTES,
    remove_repeats,
    repeated_spans,
    with_covered_bytes,
)
from kinetrace.llm.sharding import write_shards
from kinetrace.llm.tokens.bpe import round_trip
from kinetrace.llm.tokens.counts import count_tokens
from kinetrace.llm.tokens.pieces import get_vocabulary_path
from kinetrace.llm.toxicity.model import DEFAULT_THRESHOLD, score_toxicity
from kinetrace.llm.toxicity.training import fit_toxicity
from kinetrace.llm.webpages.extraction import extract_main_text
from kinetrace.queries.tables import table_path
from kinetrace.sources.storage import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 64


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents that are held out from training to evaluate accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels of the documents that are not held out."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matched item IDs."""
    contamination_df = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), spans AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM spans JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability with a model trained without the held-out labels."""
    docs_df = table(spark, data_dir, "documents")
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, load_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def token_digests() -> list[Column]:
    """Return SHA-256 columns for the token IDs and decoded bytes produced by ``round_trip``."""
    return [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and decoded bytes."""
    tokens_df = round_trip(
        table(spark, data_dir, "documents"), get_vocabulary_path(RANKS_FILE)
    )
    return tokens_df.select("doc_id", "n_tokens", *token_digests())


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and near-duplicate count (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(table(spark, data_dir, "documents")).drop("n_rows")


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
), partners AS (
    SELECT one AS doc_id, count(*) AS n_partners FROM links WHERE one <> other GROUP BY one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, coalesce(n_partners, 0) AS n_links
FROM sizes JOIN reach USING (doc_id) LEFT JOIN partners USING (doc_id) GROUP BY ALL
"""


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read each document's shard assignment back from the output files."""
    sharded_df = write_shards(
        table(spark, data_dir, "documents"), new_scratch_path(spark, "shards"), N_SHARDS
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_df.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(
        table(spark, data_dir, "documents"),
        get_vocabulary_path(TOKENIZER_FILE),
        limit=1024,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the document-level and source-level filters."""
    return apply_quality_rules(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, host, n_symbols,
           len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words OR 10 * n_symbols > n_words
                       OR 100 * n_dup_lines > 30 * n_lines AS failed
    FROM measures
), hosts AS (
    SELECT host, count(*) AS n_docs, count_if(failed) AS failures FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / n_docs) AS mean, avg(1 / n_docs) AS noise,
           (var_samp(failures / n_docs) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
           greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) AS weight
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * weight) / (n_docs + weight) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM judged LEFT JOIN rates USING (host)
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 400-byte substrings, and hash the remaining text.

    A repeated passage of just over 50 words is too short to be removed, but is still reported in
    ``n_passage_bytes``, which counts the bytes covered by duplicated 250-byte substrings.
    """
    docs_df = table(spark, data_dir, "documents")
    passage_spans_df = repeated_spans(docs_df, min_bytes=MIN_PASSAGE_BYTES)
    digests_df = remove_repeats(docs_df, within=passage_spans_df).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return with_covered_bytes(digests_df, passage_spans_df, "n_passage_bytes")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and the names of all licenses detected in it."""
    licenses_df = scan_licenses(table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages"))
