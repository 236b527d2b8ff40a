"""Near-duplicate detection using the connected components of an exact Jaccard self-join.

Identical sets are deduplicated first. The rest are grouped into neighbourhoods, keyed by the smallest id they share
a prefix token with, and each neighbourhood is partitioned into blocks of bounded size. A pair of blocks (a tile) is
compared only if their neighbourhoods share a prefix token. Each comparison emits one row per set, not per pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from kinetrace.llm.batches import map_in_arrow
from kinetrace.llm.jaccard.candidates import (
    profile_shingle_sets,
    find_shared_prefix_tokens,
    with_shingles,
)
from kinetrace.llm.jaccard.components import connected_components
from kinetrace.llm.jaccard.skipping import find_similar_sets
from kinetrace.llm.relations import (
    length_sort_key,
    select_texts_with_id,
    keep_longest_per_id,
    exclude_ids,
)
from kinetrace.operators.skew import attach
from kinetrace.sources.storage import materialize, stored_result

SHINGLES_PER_BLOCK = 250_000

# Fixed cost, in shingles, added to each set's size so that blocks of tiny sets are bounded too.
_PER_SET_OVERHEAD = 64

# Small row groups keep memory usage low when scanning the wide block rows.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": "8388608",
    "parquet.page.size.row.check.min": "1",
}


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link every pair of documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text
    shorter than ``shingle_words`` is a single shingle; a null or blank text has no shingles and is never linked.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``n_rows``
    and ``n_links`` (the number of directly linked documents). The ``n_rows`` rows that share an id are treated as
    one document, represented by the longest text. Rows with a null id are dropped.

    Counting links compares every pair of blocks in a near-duplicate cluster. With ``count_links=False``,
    ``n_links`` is omitted and already connected blocks are skipped, so the work stays linear even if one cluster
    holds a large share of the rows. ``block_shingles`` bounds memory per task and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")
    join = _SimilarityJoin(
        shingle_words,
        Fraction(threshold).limit_denominator(1_000_000),
        count_links,
        block_shingles,
    )
    return stored_result(
        docs.sparkSession,
        "jaccard-join",
        lambda: join.run(keep_longest_per_id(select_texts_with_id(docs))),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component. Rows with a null id are dropped.

    If several rows share that id, the one with the longest text is kept. Ties are broken by content, not row order.
    """
    components = jaccard_join(
        docs, shingle_words=shingle_words, threshold=threshold, count_links=False
    )
    is_representative = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    unique_docs = exclude_ids(
        docs, components.filter(~is_representative | has_duplicate_id)
    )
    duplicate_ids = components.filter(is_representative & has_duplicate_id).select(
        "doc_id"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = attach(
        docs.select("doc_id", struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "left_semi",
    )
    longest_row = max_by(
        "row", struct(length_sort_key("row.text"), to_json("row"))
    ).alias("row")
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(longest_row).select("row.*")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle_words: int
    threshold: Fraction
    count_links: bool
    block_shingles: int

    def run(self, texts: DataFrame) -> DataFrame:
        profile = materialize(
            profile_shingle_sets(texts, self.shingle_words), "set-profile"
        )
        docs = profile.drop("common")
        distinct_sets = docs.filter(col("size") > 0).groupBy("fingerprint", "size")
        distinct_sets = materialize(
            distinct_sets.agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            ),
            "distinct-sets",
        )
        sets, neighbours = self._neighbourhoods(
            texts.drop("n_rows"), profile, distinct_sets
        )

        duplicate_sets = distinct_sets.filter(col("copies") > 1).select(
            "fingerprint", "copies", col("doc_id").alias("node")
        )
        members = attach(docs, duplicate_sets, ["fingerprint"], "left").withColumn(
            "node", coalesce("node", "doc_id")
        )
        output_cols = [
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "node").alias("component_id"),
        ]
        if not self.count_links:
            return attach(
                members, self._components(sets, neighbours), ["node"], "left"
            ).select(*output_cols, "n_rows")

        groups = self._groups(sets)
        links = materialize(
            self._compare(
                sets, groups, _build_all_tiles(_build_group_pairs(groups, neighbours))
            ),
            "links",
        )
        match_counts = materialize(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "partner-counts",
        )
        members = attach(
            attach(members, connected_components(links), ["node"], "left"),
            match_counts,
            ["node"],
            "left",
        )
        n_links = coalesce("partners", lit(0)) + coalesce("copies", lit(1)) - 1
        return members.select(*output_cols, "n_rows", n_links.alias("n_links"))

    def _neighbourhoods(
        self, texts: DataFrame, profile: DataFrame, distinct_sets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate sets with their neighbourhood (``hood``), and the neighbourhood pairs sharing a token."""
        prefixes = materialize(
            find_shared_prefix_tokens(
                texts, profile, distinct_sets, self.shingle_words, self.threshold
            ),
            "prefixes",
        )
        token_stats = prefixes.groupBy("token").agg(
            F.min("doc_id"), F.max("doc_id"), F.min("size")
        )
        token_stats = (
            token_stats.toDF("token", "first", "last", "smallest")
            .filter(col("first") < col("last"))
            .drop("last")
        )
        # Positional filter: enough tokens must remain to reach the overlap required by the posting list's smallest set.
        numerator, denominator = self.threshold.as_integer_ratio()
        can_reach_overlap = (
            col("rest").cast("long") * (numerator + denominator)
            >= (col("size") + col("smallest")) * numerator
        )
        postings = attach(
            prefixes, materialize(token_stats, "prefix-lists"), ["token"]
        ).filter(can_reach_overlap)
        neighbourhoods = materialize(
            postings.groupBy("doc_id").agg(F.min("first").alias("hood")),
            "neighbourhoods",
        )

        neighbourhood_tokens = materialize(
            attach(postings, neighbourhoods, ["doc_id"])
            .select("token", "hood")
            .distinct(),
            "neighbourhood-tokens",
        )
        pairs = (
            neighbourhood_tokens.toDF("token", "left_hood")
            .join(neighbourhood_tokens.toDF("token", "right_hood"), "token")
            .drop("token")
        )
        neighbours = materialize(
            pairs.filter(col("left_hood") <= col("right_hood")).distinct(), "neighbours"
        )

        candidates = materialize(
            attach(distinct_sets.drop("fingerprint"), neighbourhoods, ["doc_id"]),
            "wanted-sets",
        )
        sets = with_shingles(attach(texts, candidates, ["doc_id"]), self.shingle_words)
        sets = materialize(sets.withColumnRenamed("doc_id", "node"), "sets")
        return sets.withColumn("settled", lit(None).cast("long")), neighbours

    def _components(self, sets: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Compute connected components without comparing every pair of blocks in a large cluster.

        The first pass compares each block of a split neighbourhood only with itself, the next block and the
        neighbourhood's smallest set, which is the likeliest match for documents that share a long passage. Pairs of
        neighbourhoods are compared by their first blocks. The second pass gives each resulting large component its
        own blocks and compares all block pairs except those within the same component.
        """
        groups = self._groups(sets)
        pairs = _build_group_pairs(groups, neighbours)
        first_block_tiles = _build_all_tiles(
            pairs.withColumns({"left_parts": lit(1), "right_parts": lit(1)})
        )
        tiles = first_block_tiles.union(
            _build_ring_tiles(groups.filter(col("parts") > 1))
        )
        components = connected_components(self._compare(sets, groups, tiles))
        is_split = greatest("left_parts", "right_parts") > 1
        pending_pairs = materialize(
            pairs.filter(is_split).select("left_hood", "right_hood"), "split-neighbours"
        )
        if pending_pairs.isEmpty():
            return components

        neighbourhoods = pending_pairs.select(
            explode(array("left_hood", "right_hood")).alias("hood")
        )
        sets = attach(
            attach(sets, neighbourhoods, ["hood"], "left_semi"),
            components,
            ["node"],
            "left",
        )
        sets = materialize(
            sets.withColumn("root", coalesce("root", "node")).drop("settled"),
            "split-sets",
        )
        large_components = (
            sets.groupBy("root")
            .agg(_total_weight().alias("weight"))
            .filter(2 * col("weight") > self.block_shingles)
        )
        large_components = materialize(
            large_components.select("root", col("root").alias("settled")),
            "large-components",
        )
        sets = attach(sets, large_components, ["root"], "left")
        groups = self._groups(sets)
        needs_comparison = ifnull(
            col("left_settled") != col("right_settled"), lit(True)
        )
        tiles = materialize(
            _build_all_tiles(
                _build_group_pairs(groups, pending_pairs).filter(needs_comparison)
            ),
            "tiles",
        )
        if tiles.isEmpty():
            return components
        return connected_components(
            self._compare(sets, groups, tiles).select("node", "root").union(components)
        )

    def _groups(self, sets: DataFrame) -> DataFrame:
        """Count the blocks needed per neighbourhood, separately for each large component and for the remaining sets."""
        n_blocks = least(ceil(_total_weight() / self.block_shingles), count("*")).alias(
            "parts"
        )
        hub = F.min(struct("size", "node"))["node"].alias("hub")
        return materialize(
            sets.groupBy(_group_key(), "hood", "settled").agg(n_blocks, hub),
            "block-groups",
        )

    def _compare(
        self, sets: DataFrame, groups: DataFrame, tiles: DataFrame
    ) -> DataFrame:
        """Return each linked set per tile, with the smallest id in its local component and its matching document count."""
        grouped_sets = attach(
            sets.select("*", _group_key()),
            groups.select("group", "parts", "hub"),
            ["group"],
        )
        is_replicated = (col("node") == col("hub")) & lit(not self.count_links)
        block_indices = when(is_replicated, _part_indices("parts")).otherwise(
            array(pmod(xxhash64("node"), "parts"))
        )
        members = collect_list(struct("node", "copies", "shingles"))
        blocks = (
            grouped_sets.withColumn("part", explode(block_indices))
            .groupBy(_block_key("group", "part"))
            .agg(members)
        )
        blocks = materialize(
            blocks.toDF("block", "members"), "blocks", _BLOCK_WRITE_OPTIONS
        )
        # A block compared with itself is joined in only once, to avoid carrying two copies.
        self_tiles = tiles.filter(col("left") == col("right")).join(
            blocks.toDF("left", "probes"), "left"
        )
        cross_tiles = tiles.filter(col("left") != col("right")).join(
            blocks.toDF("left", "probes"), "left"
        )
        cross_tiles = cross_tiles.join(blocks.toDF("right", "indexed"), "right")
        tile_inputs = cross_tiles.unionByName(
            self_tiles, allowMissingColumns=True
        ).select("probes", "indexed")
        threshold = self.threshold

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    _find_tile_components(a.as_py(), b.as_py(), threshold)
                    for a, b in zip(batch["probes"], batch["indexed"])
                ]
                yield pa.record_batch(
                    list(np.concatenate(results, axis=1)), ["node", "root", "partners"]
                )

        return map_in_arrow(
            tile_inputs, compare_tiles, "node long, root long, partners long"
        )


def _total_weight() -> Column:
    return F.sum(col("size") + _PER_SET_OVERHEAD)


def _group_key() -> Column:
    return concat_ws("/", "hood", "settled").alias("group")


def _block_key(group_col: str, part_col: str) -> Column:
    return concat_ws("#", group_col, part_col)


def _part_indices(count_col: str, start: Column | int = 0) -> Column:
    return sequence(lit(start), col(count_col) - 1)


def _build_group_pairs(groups: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each unordered pair of groups whose neighbourhoods share a token."""
    left, right = (
        groups.toDF(*(f"{side}_{name}" for name in groups.columns))
        for side in ("left", "right")
    )
    pairs = attach(attach(neighbours, left, ["left_hood"]), right, ["right_hood"])
    return pairs.filter(
        (col("left_hood") < col("right_hood"))
        | (col("left_group") <= col("right_group"))
    )


def _build_all_tiles(group_pairs: DataFrame) -> DataFrame:
    """Expand group pairs into all of their unordered block pairs."""
    right_start = when(
        col("left_group") == col("right_group"), col("left_part")
    ).otherwise(0)
    return (
        group_pairs.withColumn("left_part", explode(_part_indices("left_parts")))
        .withColumn("right_part", explode(_part_indices("right_parts", right_start)))
        .select(
            _block_key("left_group", "left_part"),
            _block_key("right_group", "right_part"),
        )
        .toDF("left", "right")
    )


def _build_ring_tiles(groups: DataFrame) -> DataFrame:
    """Pair each block with itself and with the next block in its group, wrapping around."""
    blocks = groups.withColumn("part", explode(_part_indices("parts")))
    block_pairs = blocks.withColumn(
        "other", explode(array("part", (col("part") + 1) % col("parts")))
    )
    return block_pairs.select(
        _block_key("group", "part"), _block_key("group", "other")
    ).toDF("left", "right")


def _find_tile_components(
    probes: list[dict], indexed: list[dict] | None, threshold: Fraction
) -> np.ndarray:
    """Return a 3 x n array for a tile's linked sets: id, smallest id in the component, and matching document count."""
    probes, indexed = (
        [tuple(entry.values()) for entry in side or ()] for side in (probes, indexed)
    )
    nodes, copies, buffers = zip(*probes, *indexed)
    nodes = np.array(nodes)
    copies = np.array(copies)
    sets = [np.frombuffer(buffer, np.int64) for buffer in buffers]
    roots = nodes.copy()
    match_counts = np.zeros(len(nodes), np.int64)
    for probe, matches in find_similar_sets(
        sets[: len(probes)], sets[len(probes) :], threshold
    ):
        matches = matches + (len(probes) if indexed else 0)
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        roots_to_merge = np.append(roots[matches], roots[probe])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([nodes, roots, match_counts])[:, match_counts > 0]
