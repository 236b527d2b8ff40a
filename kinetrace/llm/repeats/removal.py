"""Find and remove repeated spans in a corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinetrace.llm.relations import (
    total_span_length,
    select_texts_with_id,
    is_broadcastable,
    merge_spans,
    split_by_bloom_filter,
    spans_or_empty,
    text_or_empty,
    filter_by_ids,
    with_lists,
    limit_duplicate_rows,
)
from kinetrace.llm.repeats.fragments import (
    build_fragments,
    split_fragments,
    get_strip_widths,
)
from kinetrace.llm.repeats.index import find_repeated_windows
from kinetrace.operators.skew import MAX_HOT_KEYS, attach
from kinetrace.sources.storage import materialize, stored_result

MIN_REPEAT_BYTES = 400

# Nearly all passages of over 50 words are at least this long, though few of the shortest reach ``MIN_REPEAT_BYTES``.
MIN_PASSAGE_BYTES = 250

# Maximum number of fragments that a single key may contribute to a collection.
MAX_KEY_FRAGMENTS = 2048


def repeated_spans(
    docs_df: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_key_fragments: int = MAX_KEY_FRAGMENTS
) -> DataFrame:
    """Return ``doc_id`` and the sorted, maximal, half-open byte ``spans`` of each document that has a repeat.

    A byte is in a span if it is covered by a substring of length ``min_bytes`` that also occurs elsewhere, in the
    same document or another. Occurrences may overlap, and all are reported, including the first.
    ``max_key_fragments`` affects only the execution plan.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = select_texts_with_id(docs_df).withColumn(
        "text", col("text").cast("binary")
    )
    return stored_result(
        docs_df.sparkSession,
        "repeated-spans",
        lambda: _compute_repeated_spans(texts_df, min_bytes, max_key_fragments),
    )


def remove_repeats(
    docs_df: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    within: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``spans`` (see ``repeated_spans``), ``n_removed`` and ``kept`` bytes.

    Nothing is removed from null or short texts. Each row with an ID produces one output row and counts as a separate
    document, so a duplicate row has its text removed like any other repeat. Rows with a null ID are ignored. Spans
    are keyed by ID, so different texts that share an ID all have the union of their spans removed.

    ``within`` accepts the ``repeated_spans`` of the same documents for a smaller ``min_bytes``. These contain every
    longer repeat, so the result is unchanged, but only documents with a long enough span are searched again.
    """
    candidates_df = docs_df if within is None else _holders(docs_df, within, min_bytes)
    texts_df = select_texts_with_id(docs_df).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    joined_df = _join_spans(
        texts_df, repeated_spans(candidates_df, min_bytes=min_bytes)
    )
    return joined_df.withColumn("spans", spans_or_empty()).select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        _remove_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def with_covered_bytes(df: DataFrame, spans_df: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` with the number of bytes covered by each document's ``repeated_spans``."""
    return attach(
        df,
        spans_df.select("doc_id", total_span_length("spans").alias(name)),
        ["doc_id"],
        "left",
    ).na.fill({name: 0})


def trim_repeats(docs_df: DataFrame, *, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all columns.

    Spans are widened to character boundaries so the text stays valid UTF-8. ``n_chars`` is updated if present.
    Rows whose text is removed entirely are dropped, as are rows with a null ID. Rows without repeats are unchanged.
    """
    rows_df = docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    joined_df = _join_spans(rows_df, repeated_spans(docs_df, min_bytes=min_bytes))
    joined_df = joined_df.select(
        "row", "spans", text_or_empty("row.text").cast("binary").alias("bytes")
    )
    trimmed_text = when(col("spans").isNotNull(), _remove_spans(whole_characters=True))
    trimmed_df = joined_df.select("row", trimmed_text.alias("rest"))
    trimmed_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs_df.columns:
        trimmed_row = trimmed_row.withField(
            "n_chars", length("rest").cast(docs_df.schema["n_chars"].dataType)
        )
    output_row = when(col("rest").isNull(), col("row")).otherwise(trimmed_row)
    return (
        trimmed_df.filter(~col("rest").eqNullSafe(""))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _join_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left-join the spans. If they are too many to broadcast, most unmatched rows skip the shuffle via Bloom filter."""
    if is_broadcastable(spans_df.select(explode("spans"))):
        return df.join(broadcast(spans_df), "doc_id", "left")
    candidates_df, unmatched_df = split_by_bloom_filter(df, spans_df)
    return with_lists(candidates_df, spans_df, "doc_id", "spans").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _holders(docs_df: DataFrame, spans_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the texts that have a span of at least ``min_bytes``."""
    ids_df = spans_df.filter(
        exists("spans", lambda span: span["end"] - span["start"] >= min_bytes)
    ).select("doc_id")
    return materialize(filter_by_ids(select_texts_with_id(docs_df), ids_df), "holders")


def _compute_repeated_spans(
    texts_df: DataFrame, window: int, max_key_fragments: int
) -> DataFrame:
    """Deduplicate fragments, split oversized keys until none remain, then find repeats by suffix sorting."""
    # Two copies of a row are enough to make all of its windows repeats.
    texts_df = limit_duplicate_rows(texts_df, needed=2)
    fragments_df = build_fragments(texts_df, window)
    duplicate_span_dfs, indexable_dfs = [], []
    for width in [*get_strip_widths(window), None]:
        duplicates_df, variants_df = _deduplicate_fragments(
            fragments_df, max_key_fragments
        )
        duplicate_span_dfs.append(
            duplicates_df.select(
                "doc_id", "start", (col("start") + col("size")).alias("end")
            )
        )
        variants_df = materialize(
            (
                variants_df
                if "bytes" in variants_df.columns
                else _join_fragment_bytes(variants_df, texts_df)
            ),
            "variants",
        )
        needs_split = (col("variants") > max_key_fragments) & lit(width is not None)
        indexable_dfs.append(variants_df.filter(~needs_split))
        if variants_df.filter(needs_split).count() == 0:
            break
        fragments_df = split_fragments(variants_df.filter(needs_split), window, width)
    window_spans_df = find_repeated_windows(
        reduce(DataFrame.unionByName, indexable_dfs), window
    )
    return merge_spans(
        reduce(DataFrame.unionByName, duplicate_span_dfs, window_spans_df)
    )


def _deduplicate_fragments(
    fragments_df: DataFrame, max_key_fragments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the exact-duplicate fragments, and one fragment per variant for keys that still need indexing.

    The salt buckets of a hot key are deduplicated independently, so each bucket emits all of its variants.
    """
    marked_df = stored_result(
        fragments_df.sparkSession,
        "fragments",
        lambda: _mark_duplicate_fragments(
            _salt_hot_keys(fragments_df, max_key_fragments)
        ),
    )
    variants_df = marked_df.filter(isnotnull("variants"))
    hot_key_counts_df = broadcast(
        variants_df.filter(isnotnull("part")).groupBy("key").count()
    )
    counted_df = variants_df.join(hot_key_counts_df, "key", "left").withColumn(
        "variants", coalesce("count", "variants")
    )
    return marked_df.filter("is_copied"), counted_df.drop("is_copied", "part", "count")


def _salt_hot_keys(fragments_df: DataFrame, max_key_fragments: int) -> DataFrame:
    """Add a salt column ``part`` for hot keys, of which there are fewer than ``MAX_HOT_KEYS``. Other keys get null."""
    fragments_df = materialize(fragments_df, "all-fragments")
    threshold = max(max_key_fragments, fragments_df.count() // MAX_HOT_KEYS, 1)
    hot_keys_df = broadcast(
        materialize(
            fragments_df.groupBy("key").count().filter(col("count") > threshold),
            "hot-keys",
        )
    )
    salt = pmod(xxhash64("doc_id", "start"), ceil(col("count") / threshold))
    return (
        fragments_df.join(hot_keys_df, "key", "left")
        .withColumn("part", salt)
        .drop("count")
    )


def _mark_duplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Keep exact duplicates (``is_copied``) and fragments to index (``variants``, their salt bucket's distinct count).

    Sorting by digest makes equal fragments adjacent, so both columns are computed with one shuffle and no self-join.
    A fragment that is the only one for its key is dropped, since none of its windows can repeat.
    """
    key_window = Window.partitionBy("key", "part")
    is_hot = isnotnull("part")
    ordered_window = key_window.orderBy("digest", "doc_id", "start")
    neighbor_cols = {
        "before": lag("digest").over(ordered_window),
        "after": lead("digest").over(ordered_window),
    }
    candidates_df = fragments_df.withColumns(neighbor_cols).filter(
        is_hot | coalesce(*neighbor_cols).isNotNull()
    )
    is_first, is_last = (
        ~col("digest").eqNullSafe(col(col_name)) for col_name in neighbor_cols
    )
    is_unique = is_first & is_last
    n_variants = count_if(is_first).over(key_window)
    needs_indexing = is_hot | ((n_variants > 1) & bool_or(is_unique).over(key_window))
    marked_df = candidates_df.withColumns(
        {
            "is_copied": ~is_unique,
            "variants": when(is_first & needs_indexing, n_variants),
        }
    )
    return marked_df.filter(col("is_copied") | isnotnull("variants")).drop(
        "digest", *neighbor_cols
    )


def _join_fragment_bytes(fragments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    fragment_list = collect_list(struct(*fragments_df.columns)).alias("wanted")
    doc_fragments_df = materialize(
        fragments_df.groupBy("doc_id").agg(fragment_list), "wanted-fragments"
    )

    def add_bytes(fragment: Column) -> Column:
        return fragment.withField(
            "bytes", substring("text", fragment["start"] + 1, fragment["size"])
        )

    joined_df = filter_by_ids(texts_df, doc_fragments_df).join(
        doc_fragments_df, "doc_id"
    )
    exploded_df = joined_df.select(inline(transform("wanted", add_bytes)))
    return exploded_df.filter(length("bytes") == col("size"))


def _remove_spans(*, whole_characters: bool) -> Column:
    """Return ``bytes`` with ``spans`` removed, cast to string even if the result is not valid UTF-8."""

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def is_continuation_byte(shift: int) -> Column:
            return substring("bytes", position + shift * step + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )

        shift = (
            when(~is_continuation_byte(0), 0)
            .when(~is_continuation_byte(1), 1)
            .when(~is_continuation_byte(2), 2)
            .otherwise(3)
        )
        return position + step * shift if whole_characters else position

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring("bytes", start + 1, end - start).cast("string")

    starts = concat(
        array(lit(0)),
        transform("spans.end", lambda end: align_to_char_boundary(end, 1)),
    )
    ends = concat(
        transform("spans.start", lambda start: align_to_char_boundary(start, -1)),
        array(length("bytes")),
    )
    return array_join(zip_with(starts, ends, slice_bytes), "")
