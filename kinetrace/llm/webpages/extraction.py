"""Extract the main text of web pages by pruning DOM subtrees that score low in the site style tree."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from kinetrace.llm.batches import split_batches_by_bytes, id_field_ddl, map_in_arrow
from kinetrace.llm.quality import extract_host
from kinetrace.llm.relations import is_broadcastable, valid_utf8_text, with_lists
from kinetrace.llm.webpages.dom import FLOW_TAGS, TextBlock, Element, Page
from kinetrace.llm.webpages.style_tree import page_ratings
from kinetrace.sources.storage import materialize, stored_result

# Minimum scores for keeping a branch. Inside the article, only branches that are almost pure boilerplate are removed.
MIN_IMPORTANCE = 0.7
MIN_INFORMATION = 0.2
MIN_IMPORTANCE_IN_ARTICLE = 0.25


class BranchScore(NamedTuple):
    """Style tree scores for a branch. Branches missing from the tree are page-specific and default to 1.0."""

    importance: float = 1.0
    information: float = 1.0


def extract_main_text(pages: DataFrame, *, trust_markup: bool = True) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Removes branches that barely vary across a host's pages or carry little information. Entropy cannot distinguish
    long reader comments from the article and gives no signal for single-page hosts, so ``trust_markup`` also removes
    elements that the markup identifies as non-article content. Character references are decoded, whitespace within
    a block is collapsed to one space, and blocks are separated by a blank line.

    Every input row produces one output row and counts as a page of its host, including duplicates and rows without
    an id. Null or empty HTML produces empty text, and a page without a URL is processed without site statistics.
    """
    site = extract_host(valid_utf8_text("url")).alias("site")
    site_pages = pages.select(
        "page_id", col("url").cast("string"), site, valid_utf8_text("html")
    )
    # Ids may be null or duplicated, so use a content hash as the join key for the scores.
    keyed_pages = site_pages.withColumn("page", xxhash64("site", "html"))
    scores = stored_result(
        pages.sparkSession, "page-ratings", lambda: page_ratings(keyed_pages)
    )
    scored_pages = _join_branch_scores(keyed_pages, scores)

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            texts = []
            for site, html, nodes in zip(
                *(batch[name].to_pylist() for name in ("site", "html", "ratings"))
            ):
                node_scores = {
                    row["node"]: BranchScore(row["importance"], row["information"])
                    for row in nodes or ()
                }
                texts.append(
                    extract_page_text(Page(site or "", html), node_scores, trust_markup)
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    text_df = map_in_arrow(
        scored_pages,
        extract_batches,
        f"{id_field_ddl(pages, 'page_id')}, url string, text string",
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def _join_branch_scores(pages: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join the branch scores to each page, shuffling the HTML at most once.

    If one key per page fits in a broadcast, pages with the same nodes share a score list, which usually avoids
    shuffling the HTML at all.
    """
    if not is_broadcastable(scores):
        return with_lists(pages, scores, "page", "ratings")
    scores = scores.withColumn("layout", xxhash64("ratings.node"))
    layouts = materialize(scores.drop("page").distinct(), "layouts")
    return with_lists(
        pages.join(broadcast(scores.drop("ratings")), "page", "left"),
        layouts,
        "layout",
        "ratings",
    )


def extract_page_text(
    page: Page, node_scores: Mapping[int, BranchScore], trust_markup: bool = True
) -> str:
    """Return the text of one page after pruning boilerplate using its site's style tree scores."""
    scores = {
        element: node_scores.get(element.node, BranchScore())
        for element in page.elements
    }
    declared, excluded = _classify_by_markup(page) if trust_markup else (set(), set())
    body = _find_main_element(
        [block for block in page.blocks if block.element not in excluded],
        scores,
        bool(declared),
    )
    article = declared or _collect_subtrees(page, lambda element: element is body)
    titles = [
        element
        for element, score in scores.items()
        if element.tag == "h1" and score.importance >= MIN_IMPORTANCE
    ]
    ancestors = {*_iter_ancestors(body), *_iter_ancestors(next(iter(titles), None))}

    def is_boilerplate(element: Element) -> bool:
        importance, information = scores[element]
        if element in ancestors or (
            element.parent is body and element.tag in FLOW_TAGS
        ):
            return False
        if element in article:
            return importance < MIN_IMPORTANCE_IN_ARTICLE
        # The information threshold applies only to the root of a branch outside the article, not to its descendants.
        return importance < MIN_IMPORTANCE or (
            element.parent in ancestors and information < MIN_INFORMATION
        )

    removed = _collect_subtrees(page, is_boilerplate) | excluded
    return "\n\n".join(
        block.text for block in page.blocks if block.element not in removed
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_subtrees(page: Page, is_root: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``is_root`` and all their descendants."""
    collected = set()
    for element in page.elements:
        if element.parent in collected or is_root(element):
            collected.add(element)
    return collected


def _find_main_element(
    blocks: list[TextBlock], scores: Mapping[Element, BranchScore], has_article: bool
) -> Element | None:
    """Find the element with the most importance-weighted non-link text. It is kept even if other pages duplicate it."""
    weights = Counter()
    for element, text, link_chars in blocks:
        importance = scores[element].importance
        if has_article or importance >= MIN_IMPORTANCE_IN_ARTICLE:
            weights[element.parent if element.tag in FLOW_TAGS else element] += (
                len(text) - link_chars
            ) * importance
    return max(weights, key=weights.get, default=None)


def _classify_by_markup(page: Page) -> tuple[set[Element], set[Element]]:
    """Return the elements that the markup declares as article content, if any, and the elements it excludes."""
    candidates = [element for element in page.elements if element.is_article]
    # Ancestors of the main landmark or a titled article are layout wrappers, never boilerplate, regardless of name.
    titled_articles = (
        element.parent
        for element in page.elements
        if element.tag == "h1" and element.parent.is_article
    )
    main_elements = (element for element in candidates if element.tag == "main")
    wrappers = set(
        _iter_ancestors(next(main_elements, None) or next(titled_articles, None))
    )
    in_article = _collect_subtrees(page, lambda element: element.is_article)

    def is_boilerplate(element: Element) -> bool:
        is_page_header = element.tag == "header" and element not in in_article
        return (element.is_furniture or is_page_header) and element not in wrappers

    boilerplate = _collect_subtrees(page, is_boilerplate)
    candidates = {element for element in candidates if element not in boilerplate}
    roots = {
        element for element in candidates if element.tag == "article"
    } or candidates
    article = _collect_subtrees(page, roots.__contains__)
    return article, boilerplate | (set(page.elements) - article if article else set())
