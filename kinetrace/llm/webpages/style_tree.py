"""Merge each site's pages into a site style tree and score its nodes by entropy.

A node is a position in the site's layout. Its *presentation* entropy measures how much the arrangement of its
children varies across pages, and its *content* entropy how much its text blocks vary. A branch where neither varies
is boilerplate. A branch that varies but has little text, such as a rotating ad, gets a low information score.
Pages are merged with aggregations and nodes are scored with joins, so no single task holds a site's pages or tree.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    log,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kinetrace.llm.batches import split_batches_by_bytes, map_in_arrow
from kinetrace.llm.webpages.dom import Page
from kinetrace.operators.skew import attach
from kinetrace.sources.storage import materialize, materialize_steps

# Minimum number of pages a node must appear on to count as part of the site's layout.
MIN_PAGES = 3

# Fraction of its children's importance that a node with a single style inherits.
ATTENUATION = 0.9

_NODE_OCCURRENCE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "site": pa.string(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "depth": pa.int32(),
        "style": pa.int64(),
        "share": pa.float64(),
        "branch_chars": pa.int64(),
        "blocks": pa.list_(pa.struct({"block": pa.int64(), "chars": pa.int32()})),
    }
)


def page_ratings(pages: DataFrame) -> DataFrame:
    """Score the layout nodes of pages (``page``, ``site``, ``html``), returning a ``ratings`` array per ``page`` key.

    A ``node``'s ``importance`` is the combined entropy of its branch, and its ``information`` is importance times the
    branch's text length per page. Both are normalized so that the node with the most non-repeated text on the site
    scores 1. Pages with a null site, or from a site with fewer than ``MIN_PAGES`` pages, are omitted.
    """
    site_pages = pages.where(col("site").isNotNull()).select("page", "site", "html")
    occurrences = materialize(
        map_in_arrow(
            site_pages,
            _extract_node_occurrences,
            from_arrow_schema(_NODE_OCCURRENCE_SCHEMA),
        ),
        "page-nodes",
    )
    nodes = _compute_style_stats(occurrences).join(
        _compute_content_stats(occurrences), "node", "left"
    )
    nodes = nodes.withColumns(
        {
            "presentation": _entropy("style_repeats"),
            "content": _entropy("block_repeats"),
        }
    )
    scores = materialize(
        _score_branches(materialize(nodes, "site-nodes")), "node-ratings"
    )
    scored = attach(occurrences.select("page", "node"), scores, ["node"])
    return scored.groupBy("page").agg(
        sort_array(collect_set(struct(*scores.columns))).alias("ratings")
    )


def _extract_node_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html"):
        pages = zip(*(batch[name].to_pylist() for name in ("page", "site", "html")))
        if rows := [
            (page, site, *node)
            for page, site, html in pages
            for node in _iter_page_nodes(Page(site, html))
        ]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_NODE_OCCURRENCE_SCHEMA
            )


def _iter_page_nodes(page: Page) -> Iterator[tuple]:
    """Yield each node whose subtree contains text, with its style, share among siblings and direct text blocks."""
    blocks = defaultdict(dict)
    children = defaultdict(dict)
    elements = {}
    for element, text, _ in page.blocks:
        # Strip digits before hashing: dates and counters vary across pages without adding information.
        blocks[element.node][
            xxhash.xxh3_64_intdigest(text.encode().translate(None, b"0123456789")) >> 1
        ] = len(text)
        while element and element.node not in elements:
            elements[element.node] = element
            children[element.parent and element.parent.node][element.node] = None
            element = element.parent
    char_counts = Counter(
        {node: sum(block_lengths.values()) for node, block_lengths in blocks.items()}
    )
    for node, element in sorted(elements.items(), key=lambda item: -item[1].depth):
        parent = element.parent and element.parent.node
        style = hash(tuple(children[node]))
        share = 1 / (len(children[parent]) + (parent in blocks))
        char_counts[parent] += char_counts[node]
        yield node, parent, element.depth, style, share, char_counts[node], list(
            blocks.get(node, {}).items()
        )


def _compute_style_stats(occurrences: DataFrame) -> DataFrame:
    node_cols = ["site", "node", "parent", "depth"]
    totals = [F.sum(name).alias(name) for name in ("share", "branch_chars")]
    styles = occurrences.groupBy(*node_cols, "style").agg(
        count("*").alias("uses"), *totals
    )
    nodes = styles.groupBy(*node_cols).agg(
        F.sum("uses").alias("pages"),
        count("*").alias("styles"),
        *totals,
        _weighted_mean_log("uses", weight="uses").alias("style_repeats"),
    )
    return nodes.where(col("pages") >= MIN_PAGES)


def _compute_content_stats(occurrences: DataFrame) -> DataFrame:
    blocks = occurrences.select("node", inline("blocks")).groupBy("node", "block")
    block_counts = blocks.agg(count("*").alias("uses"), F.sum("chars").alias("chars"))
    block_repeats = _weighted_mean_log("uses", weight="chars").alias("block_repeats")
    return block_counts.groupBy("node").agg(
        block_repeats, F.sum("chars").alias("chars")
    )


def _weighted_mean_log(count_col: str, weight: str) -> Column:
    return F.sum(col(weight) * log(count_col)) / F.sum(weight)


def _entropy(mean_log_col: str) -> Column:
    """Compute entropy with the node's page count as log base: 1 if all pages differ, 0 if all are identical."""
    return F.round(1 - col(mean_log_col) / log("pages"), 9)


def _compute_node_importance(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``importance`` excluding its children, and its ``weight`` within its ``parent``.

    The more styles a node has, the less its children contribute.
    """
    child_shares = nodes.groupBy(col("parent").alias("node")).agg(
        F.sum("share").alias("shares")
    )
    content = col("content")
    decay = F.pow(lit(ATTENUATION), "styles")
    text_share = when(content.isNull(), 0.0).otherwise(
        greatest(col("pages") - col("shares"), lit(0.0))
    )
    per_share = decay / (col("shares") + text_share)
    branch_importance = (1 - decay) * col(
        "presentation"
    ) + per_share * text_share * coalesce(content, lit(0.0))
    # A leaf without text gets full importance, because its descendants vary too much to be part of the layout.
    importance = coalesce(branch_importance, content, lit(1.0)).alias("importance")
    base = nodes.join(child_shares, "node", "left").select(
        "node", "parent", "share", importance, per_share.alias("per_share")
    )
    base = materialize(base, "own-importance")
    joined = attach(
        base.drop("per_share"),
        base.select(col("node").alias("parent"), "per_share"),
        ["parent"],
        "left",
    )
    return joined.select(
        "node",
        "importance",
        "parent",
        (col("share") * col("per_share")).alias("weight"),
    )


def _propagate_importance(nodes: DataFrame) -> DataFrame:
    """Add each node's weighted importance to its ``parent``, then relink the node to its grandparent.

    Each pointer-jumping step doubles the levels covered, so even thousands of unclosed tags need only a few steps.
    """
    gains = nodes.groupBy(col("parent").alias("node")).agg(
        F.sum(col("weight") * col("importance")).alias("gain")
    )
    parents = nodes.select("node", "parent", "weight").toDF(
        "parent", "next_parent", "next_weight"
    )
    joined = attach(nodes.where(col("parent").isNotNull()), parents, ["parent"])
    edges = joined.select("node", "next_parent", col("weight") * col("next_weight"))
    importance = (col("importance") + coalesce("gain", lit(0.0))).alias("importance")
    updated = nodes.join(gains, "node", "left").select("node", importance)
    return updated.join(edges.toDF("node", "parent", "weight"), "node", "left")


def _score_branches(nodes: DataFrame) -> DataFrame:
    n_steps = (nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    composite = materialize_steps(
        _compute_node_importance(nodes), [_propagate_importance] * n_steps, "importance"
    )
    unique_chars = coalesce(col("content") * col("chars"), lit(0.0))
    baseline = struct(
        col("content").alias("importance"),
        (unique_chars / col("pages")).alias("information"),
    )
    main_nodes = nodes.groupBy("site").agg(
        max_by(baseline, struct(unique_chars, "depth", -col("node"))).alias("main")
    )
    scored = attach(nodes, materialize(main_nodes, "main-nodes"), ["site"]).join(
        composite.select("node", "importance"), "node"
    )
    scored = scored.withColumn(
        "information", col("importance") * col("branch_chars") / col("pages")
    )

    def normalize(name: str) -> Column:
        ratio = F.round(col(name) / col("main")[name], 6)
        # If all of a site's pages are duplicates, its nodes cannot be ranked, so they all score 1.
        return when(col("main.importance") != 0, ratio).otherwise(1.0).alias(name)

    return scored.select("node", normalize("importance"), normalize("information"))
