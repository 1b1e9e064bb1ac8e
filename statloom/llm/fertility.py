"""Quality filtering by tokeniser fertility: reject texts that are outliers in their language under public vocabularies.

Symbols, all-caps text and garbled encodings need more tokens per character and trigger byte fallback more often, while
repetition lowers token entropy. Typical values differ by language and script, so each group gets its own thresholds,
centred on the medians of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.text_counts import (
    count_code_points,
    count_duplicate_lines,
    detect_dominant_scripts,
    count_repeated_words,
    count_symbols,
)
from statloom.llm.texts import TextArray, map_texts, bounds_to_group_ids
from statloom.llm.vocabularies import TOKENISE_BYTES, word_vocabulary
from statloom.operators.joins import join_lookup
from statloom.runtime import materialize

MEASURES = ("chars_per_token", "byte_fallback_share", "relative_entropy")
# The token entropy of prose grows logarithmically with length up to about this many tokens, then levels off.
SATURATION_TOKENS = 256
# Round metrics to this many decimals before computing quartiles, to keep the aggregation state small for large groups.
QUARTILE_DECIMALS = 3

_NORMAL_IQR = 1.349
_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "lang string, script string, chars_per_token double, byte_fallback_share double, token_entropy double, "
    "relative_entropy double"
)


@dataclass(frozen=True)
class OutlierThresholds:
    """Limits on a document's distance from its group's medians, in standard deviations estimated from the IQR.

    Documents are grouped by language and script, falling back to script alone for groups below `min_documents`. The
    standard deviation is floored at `min_spread` times the median, or at `min_spread` for the byte fallback share.
    Documents shorter than the group's median vary more, so their limits are scaled by sqrt(median length / length).
    """

    deviations: float = 5.0
    min_spread: float = 0.015
    min_documents: int = 10

    def fault(self, quartiles: Column) -> Column:
        """Return the name of the first metric outside its limits, or null if all pass."""
        length_ratio = F.try_divide(F.exp(quartiles["log_words"][1]), "n_words")
        limit = self.deviations * F.sqrt(F.greatest(length_ratio, F.lit(1.0)))

        def robust_z_score(name: str, scale: Column | None = None) -> Column:
            q1, median, q3 = (quartiles[name][i] for i in range(3))
            min_sd = self.min_spread * (median if scale is None else scale)
            return F.try_divide(
                F.col(name) - median, F.greatest((q3 - q1) / _NORMAL_IQR, min_sd)
            )

        return (
            F.when(
                robust_z_score("byte_fallback_share", F.lit(1.0)) > limit,
                "byte_fallback",
            )
            .when(F.abs(robust_z_score("chars_per_token")) > limit, "chars_per_token")
            .when(robust_z_score("relative_entropy") < -limit, "token_entropy")
        )


def _compute_fertility(
    path: str, words: TextArray, bounds: np.ndarray, word_chars: np.ndarray
) -> list[np.ndarray]:
    vocabulary = word_vocabulary(path)
    token_ids, bounds = vocabulary.cache.encode(words, bounds)
    n_tokens = np.maximum(np.diff(bounds), 1)
    row_token_keys, counts = np.unique(
        bounds_to_group_ids(bounds) << 32 | token_ids, return_counts=True
    )
    rows = row_token_keys >> 32
    probs = counts / n_tokens[rows]
    fallback_share = np.bincount(
        rows,
        probs * vocabulary.is_fallback[row_token_keys.astype(np.uint32)],
        len(n_tokens),
    )
    entropy = np.bincount(rows, probs * np.log2(1 / probs), len(n_tokens))
    reference_entropy = np.log2(
        2 + n_tokens * SATURATION_TOKENS / (n_tokens + SATURATION_TOKENS)
    )
    return [word_chars / n_tokens, fallback_share, entropy, entropy / reference_entropy]


def compute_text_metrics(documents: DataFrame, vocab_paths: Sequence[str]) -> DataFrame:
    """Compute the `text_counts` statistics and fertility metrics over all words of each `(doc_id, text, lang)` row.

    The fertility metrics are averaged over the vocabularies: `chars_per_token`, `byte_fallback_share`, `token_entropy`
    in bits, and the length-normalised `relative_entropy`. All are 0 if the text is null or has no words.
    """

    def compute_batch(batch: pa.RecordBatch) -> tuple:
        texts = TextArray.of(batch["text"])
        words, bounds = texts.words()
        word_chars = count_code_points(TextArray(words.data, words.bounds[bounds]))
        counts = (
            word_chars,
            count_symbols(texts),
            count_duplicate_lines(texts),
            count_repeated_words(words, bounds),
        )
        fertility = np.mean(
            [
                _compute_fertility(path, words, bounds, word_chars)
                for path in vocab_paths
            ],
            axis=0,
        )
        return (
            batch["doc_id"],
            np.diff(bounds),
            *counts,
            batch["lang"],
            detect_dominant_scripts(texts),
            *fertility,
        )

    return map_texts(
        documents.select("doc_id", "text", "lang"),
        compute_batch,
        _METRICS_SCHEMA,
        size=TOKENISE_BYTES,
    )


def apply_quality_rules(
    documents: DataFrame,
    vocab_paths: Sequence[str],
    thresholds: OutlierThresholds = OutlierThresholds(),
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return the metrics from `compute_text_metrics` with `base_failed`, `kept` and `fault` (the rejection reason).

    A text fails the base rules if it has fewer than `min_words` words (including null or empty text), or if more than
    `max_repeat_percent` of its words are in repeated runs. The remaining texts set the group baselines and are kept if
    they are within their group's thresholds. A null language is treated as "". Each duplicate row is evaluated and
    returned separately.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    metrics = compute_text_metrics(documents, vocab_paths).fillna("", "lang")
    metrics = materialize(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < min_words) | is_repetitive
        )
    )

    # Deduplicate texts with identical metrics, so copies of a single text cannot dominate the baseline.
    deduped = metrics.filter(~F.col("base_failed"))
    deduped = deduped.select(
        "lang", "script", F.log("n_words").alias("log_words"), *MEASURES
    ).distinct()
    rounded = {
        name: F.round(name, QUARTILE_DECIMALS) for name in ("log_words", *MEASURES)
    }
    quartiles = F.struct(
        *(
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
            for name, value in rounded.items()
        )
    )
    by_script = deduped.groupBy("script").agg(quartiles.alias("of_script"))
    quartiles_or_null = F.when(F.count("*") >= thresholds.min_documents, quartiles)
    by_language = deduped.groupBy("lang", "script").agg(quartiles_or_null.alias("own"))
    baselines = by_language.join(by_script, "script").selectExpr(
        "lang", "script", "coalesce(own, of_script) as usual"
    )

    with_baselines = join_lookup(
        metrics, materialize(baselines), ["lang", "script"], ["doc_id"], "left"
    )
    reason = F.when(F.col("base_failed"), "base_rules").otherwise(
        thresholds.fault(F.col("usual"))
    )
    count_cols = metrics.columns[: metrics.columns.index("lang")]
    return with_baselines.select(
        *count_cols,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("fault"),
        "script",
        *MEASURES,
        "token_entropy",
    )
