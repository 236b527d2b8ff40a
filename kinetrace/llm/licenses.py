"""Licence detection using the Dice coefficient of word bigrams, in pure Spark SQL.

A licence can range from one sentence to many paragraphs, so a passage is any run of consecutive sentences, across
line and paragraph breaks. The coefficient ``2 |A & B| / (|A| + |B|)`` can reach a threshold only if the full text
contains enough of a template's bigrams, and if the passage and template are similar in size. The first bound prunes
most texts before sentence splitting, and the second limits the length of each run. Neither causes false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kinetrace.llm.license_templates import TEMPLATES
from kinetrace.llm.relations import (
    select_texts_with_id,
    is_broadcastable,
    text_or_empty,
    with_lists,
)
from kinetrace.operators.skew import attach
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import create_small_df

_SENTENCE_END_PATTERN = r"[.!?][ \t]|\n"
_WORD_PATTERN = r"[a-z\p{L}\p{N}]+"

# Passages are half-open word ranges. The Dice score and shared bigram count are negated so the best match sorts first.
_RUNS_TYPE = "array<struct<start:int,bigrams:array<long>>>"
_MATCHES_TYPE = "array<struct<distance:struct<dice:double,shared:int,license:string>,start:int,end:int>>"


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` columns. A licence may have several templates."""
    return create_small_df(spark, TEMPLATES, "license string, text string")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, *, min_dice: float = 0.8
) -> DataFrame:
    """Detect the licences in each document, using ``templates`` (``license``, ``text``) or the built-in templates.

    A passage matches the licence of its closest template if the score reaches ``min_dice`` and no better match
    covers most of the passage. This prevents part of one licence from being mistaken for a similar licence. Returns
    ``doc_id``, the best ``license`` with its ``dice`` score (both null if nothing matches) and a sorted array of all
    ``licenses``. Ties are broken by the most shared bigrams, then by licence name.

    Case, punctuation, line wrapping and the spelling "licence" are ignored. Texts and templates that are null or
    have fewer than two words never match, nor do templates with a null name. Rows that share an id produce one
    result, and rows with a null id are dropped.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie in (0, 1]")
    texts = select_texts_with_id(docs)
    templates = (
        load_builtin_templates(docs.sparkSession) if templates is None else templates
    )
    index = materialize(_build_template_index(templates), "license-bigrams")
    candidates = materialize(
        _find_candidate_templates(texts, index, min_dice), "license-candidates"
    )
    candidate_texts = attach(
        texts, candidates.select("doc_id"), ["doc_id"], "left_semi"
    )
    matches = _match_passages(_split_sentences(col("text")), col("templates"), min_dice)
    doc_matches = with_lists(candidate_texts, candidates, "doc_id", "templates").select(
        "doc_id", matches.alias("matches")
    )
    best_matches = doc_matches.select(
        "doc_id", explode_outer(_select_best_matches(col("matches"))).alias("closest")
    )
    doc_licenses = best_matches.groupBy("doc_id").agg(
        F.min("closest").alias("closest"),
        sort_array(collect_set("closest.license")).alias("licenses"),
    )
    return (
        texts.select("doc_id")
        .distinct()
        .join(doc_licenses, "doc_id", "left")
        .select(
            "doc_id",
            "closest.license",
            (-col("closest.dice")).alias("dice"),
            coalesce("licenses", array()).alias("licenses"),
        )
    )


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _hash_words(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: xxhash64(word)
    )


def _split_sentences(text: Column) -> Column:
    """Return the word hashes of each non-empty sentence. A line break also ends a sentence."""
    return F.filter(
        transform(split(_normalise_text(text), _SENTENCE_END_PATTERN), _hash_words),
        lambda words: F.size(words) > 0,
    )


def _hash_bigram(first: Column, second: Column) -> Column:
    return shiftleft(first, 1).bitwiseXOR(second)


def _distinct_bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
    return array_distinct(
        transform(leading_words, lambda word, i: _hash_bigram(word, get(words, i + 1)))
    )


def _dice_coefficient(overlap: Column, size: Column, other_size: Column) -> Column:
    return 2 * overlap / (size + other_size)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Return one row per distinct ``bigram`` of each ``template``, with the template's ``license`` and ``size``."""
    named_templates = templates.filter(col("license").isNotNull())
    tokenized = named_templates.select(
        col("license").cast("string"),
        _hash_words(_normalise_text(text_or_empty())).alias("words"),
    )
    bigram_sets = tokenized.distinct().withColumns(
        {"template": xxhash64("words"), "bigrams": _distinct_bigrams(col("words"))}
    )
    return bigram_sets.select(
        "license",
        "template",
        F.size("bigrams").alias("size"),
        explode("bigrams").alias("bigram"),
    )


def _find_candidate_templates(
    texts: DataFrame, index: DataFrame, min_dice: float
) -> DataFrame:
    """Return each document's candidate ``templates``, each with the bigrams it shares with the text (``held``)."""
    # A plain explode would make the optimizer add a filter that computes every bigram set a second time.
    bigrams = explode_outer(
        _evaluate_once(_hash_words(_normalise_text(col("text"))), _distinct_bigrams)
    )
    return (
        texts.select("doc_id", bigrams.alias("bigram"))
        .join(broadcast(index) if is_broadcastable(index) else index, "bigram")
        .groupBy("doc_id", "license", "template", "size")
        .agg(collect_set("bigram").alias("held"))
        .filter(
            _dice_coefficient(F.size("held"), F.size("held"), col("size")) >= min_dice
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("license", "size", "held")).alias("templates"))
    )


def _closest_template_distance(
    bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the distance from a passage to its closest template, or null if none reaches ``min_dice``."""
    size = F.size(bigrams)

    def compute_distance(template: Column) -> Column:
        def distance_from_overlap(overlap: Column) -> Column:
            dice = _dice_coefficient(overlap, size, template["size"])
            negated_scores = (-dice).alias("dice"), (-overlap).alias("shared")
            return when(
                dice >= min_dice,
                struct(*negated_scores, template["license"].alias("license")),
            )

        passes_size_filter = (
            _dice_coefficient(least(size, template["size"]), size, template["size"])
            >= min_dice
        )
        return when(
            passes_size_filter,
            _evaluate_once(
                F.size(array_intersect(bigrams, template["held"])),
                distance_from_overlap,
            ),
        )

    return array_min(transform(templates, compute_distance))


def _match_passages(sentences: Column, templates: Column, min_dice: float) -> Column:
    """Return the passages that match a template, best first, in a single pass over the sentences.

    Each sentence extends the active runs and starts a new one. A run is pruned once it is too large to match any
    template, or has the same bigrams as a shorter run, which replaces it. Few runs stay active even in repetitive text.
    """
    max_template_size = array_max(templates["size"])

    def make_run(start: Column, bigrams: Column) -> Column:
        return struct(start.alias("start"), bigrams.alias("bigrams"))

    def prune_runs(runs: Column) -> Column:
        def is_active(run: Column, i: Column) -> Column:
            size = F.size(run["bigrams"])
            next_size = F.size(get(runs, i + 1)["bigrams"])
            return (
                _dice_coefficient(max_template_size, size, max_template_size)
                >= min_dice
            ) & ~size.eqNullSafe(next_size)

        return F.filter(runs, is_active)

    def make_state(
        n_words: Column, last_word: Column, runs: Column, matches: Column
    ) -> Column:
        position_fields = n_words.alias("n_words"), last_word.alias("last_word")
        return struct(*position_fields, runs.alias("runs"), matches.alias("matches"))

    def process_sentence(state: Column, words: Column) -> Column:
        end = state["n_words"] + F.size(words)
        boundary_bigram = _hash_bigram(state["last_word"], words[0])

        def extend_runs(sentence_bigrams: Column) -> Column:
            new_bigrams = array_append(sentence_bigrams, boundary_bigram)
            runs = transform(
                state["runs"],
                lambda run: make_run(
                    run["start"], array_union(run["bigrams"], new_bigrams)
                ),
            )
            return _evaluate_once(
                concat(runs, array(make_run(state["n_words"], sentence_bigrams))),
                prune_runs,
            )

        def score_run(run: Column) -> Column:
            distance = _closest_template_distance(run["bigrams"], templates, min_dice)
            return struct(
                distance.alias("distance"),
                run["start"].alias("start"),
                end.alias("end"),
            )

        def build_next_state(runs: Column) -> Column:
            new_matches = F.filter(
                transform(runs, score_run), lambda match: match["distance"].isNotNull()
            )
            return make_state(
                end, element_at(words, -1), runs, concat(state["matches"], new_matches)
            )

        return _evaluate_once(
            _evaluate_once(_distinct_bigrams(words), extend_runs), build_next_state
        )

    initial_state = make_state(
        lit(0),
        lit(0).cast("long"),
        array().cast(_RUNS_TYPE),
        array().cast(_MATCHES_TYPE),
    )
    return aggregate(
        sentences,
        initial_state,
        process_sentence,
        lambda state: sort_array(state["matches"]),
    )


def _select_best_matches(matches: Column) -> Column:
    """Return each licence's minimum distance, or null if all its matches are over half covered by a better match."""

    def is_unsuppressed(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlap = least(match["end"], other["end"]) - greatest(
                match["start"], other["start"]
            )
            return (2 * overlap > match["end"] - match["start"]) & (
                other["distance"] < match["distance"]
            )

        return ~exists(matches, suppresses_match)

    def get_min_distance(license_name: Column) -> Column:
        license_matches = F.filter(
            matches, lambda match: match["distance"]["license"] == license_name
        )
        return when(
            exists(license_matches, is_unsuppressed), license_matches[0]["distance"]
        )

    return transform(array_distinct(matches["distance"]["license"]), get_min_distance)
