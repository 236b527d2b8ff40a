"""DataFrame transformations shared by the text operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kinetrace.operators.skew import (
    MAX_HOT_KEYS,
    Transform,
    attach,
    max_broadcast_rows,
    max_group_rows,
)
from kinetrace.sources.storage import materialize

# Bloom filter size in 64-bit words: small enough to broadcast, large enough for about ten million IDs.
SIEVE_WORDS = 500_000


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def valid_utf8_text(name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(name)).alias(name)


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID since results cannot reference them."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty()
    )


def limit_duplicate_rows(texts_df: DataFrame, needed: int = 1) -> DataFrame:
    """Keep at most ``needed`` copies of each distinct row, for steps where extra copies do not affect the result.

    Those steps group by ``doc_id``, so all copies of a row would otherwise be shuffled to a single task.
    """

    def cap_copies(df: DataFrame) -> DataFrame:
        copy_number = explode(sequence(lit(1), least("count", lit(needed))))
        return (
            df.groupBy(texts_df.columns)
            .count()
            .withColumn("copy", copy_number)
            .select(texts_df.columns)
        )

    return _merge_duplicate_ids(texts_df, cap_copies)


def keep_longest_per_id(texts_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the greatest ``text`` by ``length_sort_key`` and the row count ``n_rows``."""

    def select_longest(df: DataFrame) -> DataFrame:
        longest_text = F.max(length_sort_key("text"))["text"].alias("text")
        return df.groupBy("doc_id").agg(longest_text, count("*").alias("n_rows"))

    return _merge_duplicate_ids(
        texts_df.withColumn("n_rows", lit(1).cast("long")), select_longest
    )


def length_sort_key(name: str) -> Column:
    """Return a sort key that orders texts by byte length, breaking ties by byte order."""
    return struct(
        octet_length(text_or_empty(name)).alias("length"),
        text_or_empty(name).alias("text"),
    )


def _merge_duplicate_ids(texts_df: DataFrame, merge_fn: Transform) -> DataFrame:
    """Replace rows with duplicate IDs by the output of ``merge_fn``. If there are none, only the ID column is read."""
    duplicate_ids_df = (
        texts_df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids_df.count() == 0:
        return texts_df
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated-ids")
    merged_df = materialize(
        merge_fn(attach(texts_df, duplicate_ids_df, ["doc_id"], "left_semi")),
        "repeated-rows",
    )
    return attach(texts_df, duplicate_ids_df, ["doc_id"], "left_anti").unionByName(
        merged_df
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast. Triggers a count."""
    return lookup.count() <= max_broadcast_rows(lookup.sparkSession)


def exclude_ids(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``rejected_df``, preserving all columns."""
    ids_df = rejected_df.select("doc_id")
    valid_df = docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    return valid_df.join(
        broadcast(ids_df) if is_broadcastable(ids_df) else ids_df, "doc_id", "left_anti"
    ).select("row.*")


def filter_by_ids(rows: DataFrame, target_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``target_df``. A Bloom filter drops most other rows before any shuffle."""
    ids_df = target_df.select("doc_id")
    if is_broadcastable(ids_df):
        return rows.join(broadcast(ids_df), "doc_id", "left_semi")
    return attach(
        split_by_bloom_filter(rows, ids_df)[0], ids_df, ["doc_id"], "left_semi"
    )


def split_by_bloom_filter(
    rows: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, by whether ``doc_id`` may be in ``target_df`` or definitely is not.

    Each target ID sets three bits in one word of a Bloom filter. The false positive rate grows as the filter fills.
    """
    word_index = pmod(xxhash64(col("doc_id").cast("long")), SIEVE_WORDS)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, hash(bigint(doc_id), {seed}) & 63)" for seed in range(3)
        )
    )
    bloom_df = materialize(
        target_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        ),
        "sieve",
    )
    joined_df = rows.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def with_lists(rows: DataFrame, lookup: DataFrame, key: str, lists: str) -> DataFrame:
    """Left-join a lookup table with an array column, broadcasting it if a count of its elements is small enough.

    Otherwise use a salted shuffle join: rows with a hot key are salted by input partition ID, and the key's lookup
    rows are replicated for each salt. Rows with a null key match nothing and are also spread by partition ID.
    """
    n_elements = lookup.agg(F.sum(size(lists))).first()[0] or 0
    if n_elements <= max_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(lookup), key, "left")
    hot_keys_df = broadcast(_find_hot_key_splits(rows, key))
    partition_id = spark_partition_id()
    n_salts = coalesce("_n_parts", lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_part", when(isnull(key), partition_id).otherwise(partition_id % n_salts)
    )
    replicated_df = lookup.join(hot_keys_df, key, "left").withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_n_parts")
        .join(replicated_df.drop("_n_parts"), [key, "_part"], "left")
        .drop("_part")
    )


def _find_hot_key_splits(rows: DataFrame, key: str) -> DataFrame:
    """Find hot keys and their salt counts. Each has over 1/``MAX_HOT_KEYS`` of all rows, which bounds their number."""
    threshold = max(max_group_rows(rows.sparkSession), rows.count() // MAX_HOT_KEYS)
    hot_keys_df = rows.groupBy(key).count().filter(col("count") > threshold)
    return materialize(
        hot_keys_df.select(
            key, ceil(col("count") / threshold).cast("int").alias("_n_parts")
        ),
        "hot-keys",
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open spans ``(doc_id, start, end)`` into one sorted array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    numbered_df = flagged_df.withColumn("run", F.sum("opens").over(doc_window))
    merged_df = numbered_df.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def spans_or_empty() -> Column:
    """Return the ``spans`` column, replacing nulls from an outer join with an empty array."""
    return coalesce("spans", array().cast("array<struct<start:int,end:int>>")).alias(
        "spans"
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
