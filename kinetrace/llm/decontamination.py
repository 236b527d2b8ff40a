"""Benchmark contamination detection using a prefix-filtered set similarity join in pure Spark SQL.

A benchmark window is a set of word shingles, each at a fixed offset. A document span that matches ``needed`` of
the window's ``n`` shingles must match at least one in any subset of ``n - needed + 1``. The join therefore uses
only a prefix of that many rarest shingles, and only the resulting candidate spans are verified word by word.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from kinetrace.llm.relations import (
    total_span_length,
    select_texts_with_id,
    is_broadcastable,
    merge_spans,
    spans_or_empty,
    text_or_empty,
    limit_duplicate_rows,
)
from kinetrace.sources.storage import materialize

# Applied after ASCII lowercasing: a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Size, in 64-bit words, of the Bloom filter used when the benchmark is too large to broadcast.
SIEVE_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each document that match an item in ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document span
    of the same length matches if it has at least ``min_containment`` of the window's shingles at the same offsets.
    The default requires an exact word-level match. ASCII case, ASCII punctuation and whitespace are ignored.

    Returns ``doc_id``, ``n_words``, ``spans`` (half-open word ranges covered by any match), ``n_hit``
    (total span length) and ``item_ids`` (sorted as strings). Rows with the same id produce one output row, and
    rows with a null id are dropped. Text that is null or has no words produces no words or windows. Items with
    a null id still contribute to ``spans`` but are omitted from ``item_ids``.
    """
    if not 0 < min_containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "min_containment must lie in (0, 1], and windows and shingles need a word"
        )
    texts = limit_duplicate_rows(select_texts_with_id(docs))
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    window_shingles = materialize(
        _build_window_shingles(windows, shingle_words, min_containment),
        "benchmark-shingles",
    )

    widths = sorted(
        width for (width,) in window_shingles.select("width").distinct().collect()
    ) or [shingle_words]
    doc_shingles = _build_document_shingles(texts, widths)
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, doc_shingles), "benchmark-prefixes"
    )
    matches = materialize(
        _find_verified_matches(texts, doc_shingles, prefixes), "benchmark-occurrences"
    )

    hits = matches.filter(col("window").isNotNull())
    spans = merge_spans(
        hits.select("doc_id", "start", (col("start") + size("window")).alias("end"))
    )
    window_lookup = broadcast(windows) if is_broadcastable(windows) else windows
    matched_items = (
        hits.select("doc_id", "window").distinct().join(window_lookup, "window")
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = matches.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words")
    )
    return (
        word_counts.join(spans, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            spans_or_empty(),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("n_hit", total_span_length("spans"))
    )


def _tokenize_words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    """Hash the ``width`` words starting at the given position. Return null if fewer words remain."""
    hashed = xxhash64(
        *(get(words_col, col(position_col) + offset) for offset in range(width))
    )
    return when(col(position_col) + width <= size(words_col), hashed)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _tokenize_words()).filter(
        size("words") > 0
    )
    starts = explode(
        sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    )
    exploded = items.select("*", starts.alias("start"))
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _build_window_shingles(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the minimum overlap required for a match."""
    n_shingles = size("window") - col("width") + 1
    token = coalesce(
        *(
            _hash_shingle("window", "offset", width)
            for width in range(shingle_words, 0, -1)
        )
    )
    return (
        windows.select("window")
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn(
            "needed", greatest(ceil(F.round(n_shingles * min_containment, 9)), lit(1))
        )
        .withColumn("prefix_length", n_shingles - col("needed") + 1)
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn("token", token)
    )


def _build_document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    # With a non-outer explode, the optimizer would infer a filter that tokenizes every text a second time.
    exploded = texts.select("doc_id", _tokenize_words()).select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = explode_outer(
        array(*(_hash_shingle("words", "position", width) for width in widths))
    )
    return exploded.select(
        "doc_id",
        "words",
        size("words").alias("n_words"),
        "position",
        shingles.alias("shingle"),
    )


def _apply_bloom_filter(doc_shingles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Drop most shingles not in ``tokens`` with a fixed-size Bloom filter, for token sets too large to broadcast."""

    def slot_index(hash_col: str) -> Column:
        return pmod(shiftright(hash_col, 18), lit(SIEVE_WORDS))

    def bit_mask(hash_col: str) -> Column:
        return expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )

    bloom_filter = tokens.groupBy(slot_index("token").alias("slot")).agg(
        bit_or(bit_mask("token")).alias("bits")
    )
    might_contain = (slot_index("shingle") == col("slot")) & (
        col("bits").bitwiseAND(bit_mask("shingle")) == bit_mask("shingle")
    )
    return doc_shingles.join(broadcast(bloom_filter), might_contain, "left_semi")


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select each window's prefix shingles, ranked by ascending corpus frequency."""
    tokens = materialize(window_shingles.select("token").distinct(), "benchmark-tokens")
    doc_shingles, tokens = (
        (doc_shingles, broadcast(tokens))
        if is_broadcastable(tokens)
        else (_apply_bloom_filter(doc_shingles, tokens), tokens)
    )
    counts = (
        doc_shingles.select(col("shingle").alias("token"))
        .join(tokens, "token")
        .groupBy("token")
        .count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = window_shingles.join(counts, "token", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter(col("rank") <= col("prefix_length")).select(
        "token", "offset", "window", "width", "needed"
    )


def _find_verified_matches(
    texts: DataFrame, doc_shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return verified matches. Every document keeps a row for its word count, with a null window if necessary.

    If the prefixes can be broadcast, no text is shuffled. Otherwise, the shingles that pass a Bloom filter are
    shuffle-joined with the prefixes, and the few resulting candidates are joined back to their texts.
    """
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + size("window") <= col("n_words"))
    is_candidate = (col("shingle") == col("token")) & in_bounds
    if is_broadcastable(prefixes):
        is_word_count_row = coalesce("position", lit(0)) == 0
        joined = doc_shingles.join(broadcast(prefixes), is_candidate, "left")
        candidates = joined.filter(col("window").isNotNull() | is_word_count_row)
    else:
        is_word_count_row = lit(True)
        prefix_hits = _apply_bloom_filter(doc_shingles.drop("words"), prefixes).join(
            prefixes, is_candidate
        )
        hits_by_doc = prefix_hits.groupBy("doc_id").agg(
            collect_list(struct("position", *prefixes.columns)).alias("listed")
        )
        tokenized = texts.join(hits_by_doc, "doc_id", "left").select(
            "doc_id", "listed", _tokenize_words()
        )
        candidates = tokenized.select("doc_id", "words", inline_outer("listed"))

    # Wrapping the span in a generator blocks predicate pushdown, which would run the comparison for every word.
    span = explode_outer(array(F.slice("words", start + 1, size("window")))).alias(
        "span"
    )
    spans = (
        candidates.withColumn("n_words", size("words")).select("*", span).drop("words")
    )

    def is_shingle_match(_: Column, offset: Column) -> Column:
        return F.slice("span", offset + 1, "width") == F.slice(
            "window", offset + 1, "width"
        )

    shingle_starts = F.slice("window", 1, size("window") - col("width") + 1)
    is_contained = size(F.filter(shingle_starts, is_shingle_match)) >= col("needed")
    window = when(is_contained, col("window")).alias("window")
    return spans.filter(is_contained | is_word_count_row).select(
        "doc_id", "n_words", start.alias("start"), window
    )
