"""Licence detection using the Dice coefficient over word bigrams, implemented with Spark SQL functions only.

Passage matching checks each line, each paragraph and the full text, which covers one-line notices, wrapped headers and
licence files. Two filters prune nearly all comparisons without false negatives. Length filter: a passage with `a`
bigrams can reach coefficient `t` against a template with `b` only if `t / (2 - t) <= a / b <= (2 - t) / t`. Overlap
filter: a match must share at least `b * t / (2 - t)` bigrams with the template, so it must contain at least one of any
`b - ceil(b * t / (2 - t)) + 1` template bigrams. Such a subset is used as a prefilter.

Licence text embedded in other text does not align with a passage, so it is matched with sliding windows that have the
template's word count and can span line breaks. The overlap filter prunes windows with too few template bigrams.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.llm.licence_templates import TEMPLATES
from statloom.runtime import SizeLimitError

# The templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 16 << 20
_EPSILON = 1e-9


def normalize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words, normalizing the British "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _all_bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_all_bigrams(words))


def _with_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add `words`, `bigrams` and `size`. Using `explode` stops later filters and joins from recomputing the arrays."""
    words_df = df.withColumn(
        "words", F.explode(F.array(normalize_words(F.col(text_col))))
    )
    bigrams_df = words_df.withColumn(
        "bigrams", F.explode(F.array(_distinct_bigrams(F.col("words"))))
    )
    return bigrams_df.withColumn("size", F.size("bigrams"))


def select_prefilter_bigrams(
    template_bigrams: Iterable[Sequence[str]], threshold: float
) -> list[str]:
    """Select bigrams such that every match contains at least one. Longer bigrams are preferred as they are rarer."""
    selected = set()
    for bigrams in template_bigrams:
        min_overlap = math.ceil(len(bigrams) * threshold / (2 - threshold) - _EPSILON)
        ranked = sorted(
            bigrams, key=lambda bigram: (bigram not in selected, -len(bigram), bigram)
        )
        selected.update(ranked[: len(bigrams) - min_overlap + 1])
    return sorted(selected)


def _has_prefilter_bigram(text: Column, prefilter: Sequence[str]) -> Column:
    first_words = sorted({bigram.split()[0] for bigram in prefilter})

    def find_prefilter_hits(words: Column) -> Column:
        def starts_prefilter_bigram(word: Column, index: Column) -> Column:
            return word.isin(first_words) & F.concat(
                word, F.lit(" "), F.get(words, index + 1)
            ).isin(prefilter)

        return F.filter(words, starts_prefilter_bigram)

    return F.exists(
        F.array(normalize_words(text)),
        lambda words: F.size(find_prefilter_hits(words)) > 0,
    )


def _size_bucket(size: Column) -> Column:
    return F.floor(4 * F.log2(F.greatest(size, F.lit(1))))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[DataFrame, list[str], int]:
    """Return the template DataFrame, the prefilter bigrams and the longest template's word count.

    The `least` and `most` columns bound the number of distinct bigrams in a match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise SizeLimitError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    records = F.lit(
        json.dumps(
            [{"licence": licence, "wording": text} for licence, text in templates]
        )
    )
    records = F.inline(
        F.from_json(records, "array<struct<licence string, wording string>>")
    )
    templates_df = _with_bigrams(
        spark.range(0, 1, numPartitions=1).select(records), "wording"
    ).filter("size > 0")
    rows = templates_df.select("bigrams", F.size("words").alias("length")).collect()
    prefilter = select_prefilter_bigrams((row.bigrams for row in rows), threshold)
    ratio = threshold / (2 - threshold)
    bounds = {
        "least": F.ceil(F.col("size") * ratio - _EPSILON),
        "most": F.floor(F.col("size") / ratio + _EPSILON),
    }
    return (
        templates_df.withColumns(bounds),
        prefilter,
        max((row.length for row in rows), default=1),
    )


def find_passage_matches(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match the passages of `(doc_id, text)` rows against `(licence, wording)` templates.

    Returns `(doc_id, passage, licence, dice)` with the best licence for each passage that scores at least `threshold`.
    Ties are broken by licence name.
    """
    templates_df, prefilter, _ = _prepare_templates(
        documents.sparkSession, templates, threshold
    )
    templates_by_size = templates_df.select(
        "licence",
        F.col("bigrams").alias("template"),
        "least",
        "most",
        F.explode(
            F.sequence(_size_bucket(F.col("least")), _size_bucket(F.col("most")))
        ).alias("size_class"),
    )

    passes_prefilter = _has_prefilter_bigram(F.col("passage"), prefilter)
    parts = F.concat(
        F.array("passage"), F.split("passage", r"\n\s*\n"), F.split("passage", r"\n")
    )
    candidate_docs = documents.select("doc_id", F.col("text").alias("passage")).filter(
        passes_prefilter
    )
    passages = candidate_docs.withColumn(
        "passage", F.explode(F.array_distinct(parts))
    ).filter(passes_prefilter)
    passages = _with_bigrams(passages, "passage")
    dice = (
        2
        * F.size(F.array_intersect("bigrams", "template"))
        / (F.col("size") + F.size("template"))
    )
    return (
        passages.withColumn("size_class", _size_bucket(F.col("size")))
        .join(F.broadcast(templates_by_size), "size_class")
        .filter(
            F.col("size").between(F.col("least"), F.col("most")) & (dice >= threshold)
        )
        .groupBy("doc_id", "passage")
        .agg(
            F.min_by("licence", F.struct(-dice, "licence")).alias("licence"),
            F.max(dice).alias("dice"),
        )
    )


def _chunk_documents(
    documents: DataFrame, prefilter: Sequence[str], stride: int
) -> DataFrame:
    """Split prefiltered documents into overlapping bigram chunks, so downstream rows do not carry the full text.

    A chunk starts every `stride` bigrams. `pairs` holds up to `2 * stride` bigrams from `offset`, which covers every
    window that starts before the next chunk. `total` is the document's bigram count.
    """
    bigrams_df = documents.filter(
        _has_prefilter_bigram(F.col("text"), prefilter)
    ).select(
        "doc_id",
        F.sha2("text", 256).alias("digest"),
        F.explode(
            F.transform(F.array(normalize_words(F.col("text"))), _all_bigrams)
        ).alias("all_pairs"),
    )

    def build_chunk(offset: Column) -> Column:
        bigrams = F.slice("all_pairs", offset + 1, 2 * stride)
        return F.struct(
            offset.alias("offset"),
            F.size("all_pairs").alias("total"),
            bigrams.alias("pairs"),
        )

    offsets = F.sequence(F.lit(0), F.size("all_pairs"), F.lit(stride))
    return bigrams_df.select(
        "doc_id", "digest", F.inline(F.transform(offsets, build_chunk))
    )


def _score_windows(candidates: DataFrame, stride: int) -> DataFrame:
    """Score each chunk's windows of `width` bigrams that contain `least` or more bigrams from `template`."""
    hits = F.col("hits")
    width = F.least("width", "total")
    last_start = F.least(F.lit(stride - 1), F.col("total") - width - F.col("offset"))

    def get_window_starts(first_hit: Column, index: Column) -> Column:
        last_hit = F.get(hits, index + F.col("least").cast("int") - 1)
        lo = F.greatest(F.get(hits, index - 1) + 1, last_hit - width + 1, F.lit(0))
        hi = F.least(first_hit, last_start)
        return F.when(last_hit.isNotNull() & (lo <= hi), F.sequence(lo, hi))

    def score_window(start: Column) -> Column:
        pairs = F.slice("pairs", start + 1, width)
        dice = (
            2
            * F.size(F.array_intersect(pairs, "template"))
            / (F.size(F.array_distinct(pairs)) + F.size("template"))
        )
        return F.struct(
            (F.col("offset") + start).alias("start"),
            (width + 1).alias("length"),
            dice.alias("dice"),
        )

    hit_positions = F.transform(
        "pairs",
        lambda bigram, index: F.when(F.array_contains("template", bigram), index),
    )
    starts = F.flatten(F.array_compact(F.transform(hits, get_window_starts)))
    hits_df = candidates.withColumn(
        "hits", F.explode(F.array(F.array_compact(hit_positions)))
    )
    return hits_df.select(
        "doc_id", "digest", "licence", F.inline(F.transform(starts, score_window))
    )


def _select_best_windows(windows: DataFrame) -> DataFrame:
    """Deduplicate each group of overlapping windows with greedy non-maximum suppression."""

    def add_unless_duplicate(selected: Column, window: Column) -> Column:
        def is_duplicate(other: Column) -> Column:
            overlap = F.least(window["end"], other["end"]) - F.greatest(
                window["start"], other["start"]
            )
            return 2 * overlap > F.greatest(window["length"], other["length"])

        return F.when(F.exists(selected, is_duplicate), selected).otherwise(
            F.concat(F.array(window), selected)
        )

    window_spec = Window.partitionBy("doc_id", "digest").orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.struct(
        -F.col("dice"), -F.col("length"), "licence", "start", "end", "length", "dice"
    )
    return (
        windows.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens_run", F.col("start") >= max_previous_end)
        .withColumn("run", F.count_if("opens_run").over(window_spec))
        .groupBy("doc_id", "digest", "run")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("ranked"))
        .select(
            "doc_id",
            F.inline(
                F.aggregate("ranked", F.slice("ranked", 1, 1), add_unless_duplicate)
            ),
        )
        .select("doc_id", "start", "length", "licence", "dice")
    )


def find_embedded_matches(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match sliding windows over `(doc_id, text)` rows against templates of the same word count.

    Returns `(doc_id, start, length, licence, dice)` for windows that score at least `threshold`. Positions are
    zero-based indexes into `normalize_words`. A text shorter than a template is treated as a single window.

    Related licences differ by only a few words, so the same text can match several templates at several offsets. When
    windows overlap by more than half of each, the best is kept, ranked by coefficient, length, name, then position.
    """
    templates_df, prefilter, stride = _prepare_templates(
        documents.sparkSession, templates, threshold
    )

    def intersect_prefilter(bigrams_col: str) -> Column:
        return F.array_distinct(
            F.filter(bigrams_col, lambda bigram: bigram.isin(prefilter))
        )

    templates_by_bigram = templates_df.select(
        "licence",
        F.col("bigrams").alias("template"),
        "least",
        (F.size("words") - 1).alias("width"),
        F.explode(intersect_prefilter("bigrams")).alias("cue"),
    )
    is_first_shared_bigram = F.col("cue") == F.array_min(
        F.array_intersect("cues", "template")
    )
    candidates = (
        _chunk_documents(documents, prefilter, stride)
        .withColumn("cues", F.explode(F.array(intersect_prefilter("pairs"))))
        .withColumn("cue", F.explode("cues"))
        .join(F.broadcast(templates_by_bigram), "cue")
        .filter(
            is_first_shared_bigram
            & (F.size(F.array_intersect("pairs", "template")) >= F.col("least"))
        )
    )
    return _select_best_windows(
        _score_windows(candidates, stride).filter(F.col("dice") >= threshold)
    )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per `doc_id` with its best `licence` and `dice`, and a sorted list of all matched `licences`.

    Combines `find_passage_matches` and `find_embedded_matches`. Ties prefer passages to windows, then longer windows.

    Unmatched documents, including null or empty ones, get nulls and an empty list. Rows with the same id, including a
    null id, are treated as one document.
    """
    passages = find_passage_matches(documents, templates, threshold).drop("passage")
    windows = find_embedded_matches(documents, templates, threshold).drop("start")
    matches = passages.unionByName(windows, allowMissingColumns=True)
    sort_key = F.struct(
        -F.col("dice"), F.isnotnull("length"), -F.col("length"), "licence"
    )
    best_match = F.min(F.when(F.isnotnull("licence"), sort_key))
    return (
        matches.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            best_match["licence"].alias("licence"),
            F.max("dice").alias("dice"),
            F.array_sort(F.collect_set("licence")).alias("licences"),
        )
    )
