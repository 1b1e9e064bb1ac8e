"""Score toxicity as expected severity, using cumulative-link ordinal regression on sparse term features.

Terms are lowercased words and their stems. Each feature is the square root of a term's relative frequency, so a long
text's score is neither diluted by its length nor dominated by a single word. Spark selects informative terms and builds
features for a bounded sample of labeled documents, a small model is fitted to them, and Spark scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.fragments import Fragments
from statloom.llm.ordinal import SparseRows, fit_ordinal
from statloom.llm.texts import (
    TextArray,
    lengths_to_bounds,
    flatten,
    to_list_array,
    map_texts,
    bounds_to_group_ids,
    prepare_workers,
    iter_slices,
)
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import materialize

STEM_LETTERS = 5
# Pseudocount added to each text's word count to smooth the term frequencies of very short texts.
PRIOR_WORDS = 100
# Minimum likelihood-ratio statistic for selecting a term: p < 0.001 with one degree of freedom.
MIN_EVIDENCE = 10.83
TERM_SLICE_BYTES = 2 << 20
# A training text's sketch covers up to SKETCH_SIZE passages of about SKETCH_WINDOW / 2 bytes each.
SKETCH_SIZE, SKETCH_WINDOW = 8, 50

# Non-alphanumeric ASCII delimits words; the Unicode punctuation below is trimmed from both ends of each word.
_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—·\xa0"


def extract_term_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse document-term feature matrix and its vocabulary, which defaults to all terms in `texts`."""
    text_array = TextArray.of(texts)
    words, bounds = text_array.split(_IS_SEPARATOR[text_array.data])
    encoded = words.to_arrow().dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(_as_strings(encoded.dictionary)), _UNICODE_PUNCTUATION
    )
    stems = pc.utf8_replace_slice(
        normalized, STEM_LETTERS, len(text_array.data) + STEM_LETTERS, "*"
    )
    terms = pa.concat_arrays(
        [
            normalized,
            pc.if_else(
                pc.greater(pc.utf8_length(normalized), STEM_LETTERS), stems, None
            ),
        ]
    )
    if vocabulary is None:
        terms = terms.dictionary_encode()
        vocabulary = terms.dictionary
        term_ids = terms.indices
    else:
        term_ids = pc.index_in(terms, vocabulary)
    columns = (
        term_ids.fill_null(-1).to_numpy().reshape(2, -1)[:, encoded.indices.to_numpy()]
    )
    text_ids = np.broadcast_to(bounds_to_group_ids(bounds), columns.shape)
    packed_keys, counts = np.unique(
        text_ids[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    values = np.sqrt(counts / (np.diff(bounds)[rows] + PRIOR_WORDS))
    return (
        SparseRows(
            rows, packed_keys.astype(np.int32), values, (len(texts), len(vocabulary))
        ),
        vocabulary,
    )


def _as_strings(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [word.decode(errors="replace") for word in words.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and a threshold between each pair of adjacent `grades`."""

    terms: list[str]
    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    def score(self, text: Column) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            vocabulary = pa.array(self.terms, pa.string())
            chunks = (
                extract_term_features(texts[rows], vocabulary)[0]
                for rows in iter_slices(texts, TERM_SLICE_BYTES)
            )
            return pa.array(
                np.concatenate([[], *(chunk.times(self.weights) for chunk in chunks)])
            )

        return F.arrow_udf(score_batch, "double")(text)

    def chances_above(self, score: Column) -> list[Column]:
        """Return the probability of exceeding each grade except the highest."""
        return [1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds]

    def expectation(self, values: list[float], score: Column) -> Column:
        """Return the expectation of `values`, one per grade, under the predicted grade distribution."""
        steps = zip(np.diff(values).tolist(), self.chances_above(score))
        return sum(
            (delta * probability for delta, probability in steps if delta),
            F.lit(float(values[0])),
        )

    def toxic_probability(self, score: Column) -> Column:
        return self.expectation([float(grade > 0) for grade in self.grades], score)


@dataclass(frozen=True)
class TrainingSet:
    """The features and grades of the training texts."""

    terms: list[str]
    features: SparseRows
    grades: np.ndarray

    def graded_by_density(self, levels: int = 2) -> TrainingSet:
        """Convert binary labels to ordinal grades. Flagged texts are binned into `levels` quantiles, numbered from 1,
        by their density of terms that occur mostly in flagged texts."""
        is_flagged = self.grades > 0
        features = self.features
        if not is_flagged.any():
            return self
        term_polarity = np.bincount(
            features.columns, is_flagged[features.rows] - 0.5, len(self.terms)
        )
        density = features.times(term_polarity > 0)
        bin_edges = np.quantile(density[is_flagged], np.arange(1, levels) / levels)
        return replace(
            self, grades=np.where(is_flagged, 1 + bin_edges.searchsorted(density), 0)
        )

    def fit(self, penalty: float = 0.001) -> SeverityModel:
        """Fit the model. With fewer than two distinct grades it predicts a constant: the only grade, or 0 if none."""
        grades, grade_indices = np.unique(self.grades, return_inverse=True)
        weights, thresholds = fit_ordinal(self.features, grade_indices, penalty)
        return SeverityModel(
            self.terms, weights, grades.tolist() or [0], thresholds.tolist()
        )


def build_training_set(
    documents: DataFrame,
    grades: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 2048,
) -> TrainingSet:
    """Build a training set from `(doc_id, text)` and `(doc_id, grade)`, where grade 0 is harmless and higher is worse.

    Samples at most `max_rows` graded ids by hash and selects at most `max_terms` terms, those most significantly
    overrepresented above grade 0. Rows with a null id, text or grade are dropped, and a text with several grades gets
    the highest. Exact and near duplicates count once, so a large duplicate cluster cannot make its words look toxic.
    """
    labels = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(labels, max_rows), "doc_id")
    )
    distinct_texts = texts.groupBy("text").agg(
        F.max("grade").cast("int").alias("grade")
    )
    sample = _deduplicate_sample(
        materialize(distinct_texts.withColumn("hash", F.xxhash64("text"))), max_rows
    )
    terms = _select_informative_terms(sample, max_terms)

    def featurize_batch(batch: pa.RecordBatch) -> tuple:
        features, _ = extract_term_features(batch["text"], pa.array(terms, pa.string()))
        bounds = features.rows.searchsorted(np.arange(len(batch) + 1))
        return (
            batch["hash"],
            batch["grade"],
            to_list_array(features.columns, bounds),
            to_list_array(features.values, bounds),
        )

    schema = "hash bigint, grade int, columns array<int>, values array<double>"
    table = map_texts(sample, featurize_batch, schema).toArrow().sort_by("hash")
    (columns, lengths), (values, _) = flatten(table["columns"]), flatten(
        table["values"]
    )
    features = SparseRows(
        bounds_to_group_ids(lengths_to_bounds(lengths)),
        columns,
        values,
        (len(table), len(terms)),
    )
    return TrainingSet(terms, features, table["grade"].to_numpy())


def _deduplicate_sample(sample: DataFrame, max_rows: int) -> DataFrame:
    """Drop near duplicates: texts that share most of their sketch with same-grade texts that have a smaller `hash`."""

    def compute_sketches(batch: pa.RecordBatch) -> tuple:
        fragments = Fragments.of(TextArray.of(batch["text"]), SKETCH_WINDOW)
        anchors = np.split(
            fragments.anchors, fragments.rows.searchsorted(np.arange(1, len(batch)))
        )
        return (
            batch["hash"],
            batch["grade"],
            [np.unique(hashes)[:SKETCH_SIZE].view(np.int64) for hashes in anchors],
        )

    sketches = map_texts(
        sample, compute_sketches, "hash bigint, grade int, anchor array<bigint>"
    )
    passages = materialize(sketches).withColumn("anchor", F.explode("anchor"))
    first_occurrences = passages.groupBy("grade", "anchor").agg(
        F.min("hash").alias("first")
    )
    near_duplicates = (
        passages.join(materialize(first_occurrences).hint("merge"), ["grade", "anchor"])
        .groupBy("hash")
        .agg(F.avg((F.col("first") < F.col("hash")).cast("int")).alias("shared"))
        .filter("shared > 0.5")
    )
    return sample.join(
        broadcast_if_small(materialize(near_duplicates), max_rows), "hash", "left_anti"
    )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    prior = sample.agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0]
    if prior in (None, 0, 1):
        return []

    def count_document_frequencies(batch: pa.RecordBatch) -> tuple:
        features, terms = extract_term_features(batch["text"])
        flagged = features.columns[batch["grade"].to_numpy()[features.rows] > 0]
        return (
            terms,
            np.bincount(features.columns, minlength=len(terms)),
            np.bincount(flagged, minlength=len(terms)),
        )

    def g_component(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (expected_rate * F.col("texts")))
        ).otherwise(0.0)

    counts = map_texts(
        sample,
        count_document_frequencies,
        "term string, texts bigint, flagged bigint",
        size=TERM_SLICE_BYTES,
    )
    g_statistic = 2 * (
        g_component(F.col("flagged"), prior)
        + g_component(F.col("texts") - F.col("flagged"), 1 - prior)
    )
    ranked_terms = (
        counts.groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("flagged").alias("flagged"))
        .filter(
            (F.col("flagged") > prior * F.col("texts")) & (g_statistic >= MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked_terms.select("term").take(max_terms)]


def score_toxicity(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `(doc_id, expected_severity, grade, toxic_probability, toxic)` for each `(doc_id, text)` row.

    `grade` is the median of the predicted distribution. A text is `toxic` if its probability of a grade above 0 is at
    least `threshold`. Null text is treated as empty, with score 0. Rows are scored independently, regardless of id.
    """
    prepare_workers(documents.sparkSession)
    score = F.col("score")
    grade_index = sum(
        ((score >= cutpoint).cast("int") for cutpoint in model.thresholds), F.lit(0)
    )
    return documents.select("doc_id", model.score(F.col("text")).alias("score")).select(
        "doc_id",
        model.expectation(model.grades, score).alias("expected_severity"),
        F.lit(model.grades)[grade_index].alias("grade"),
        model.toxic_probability(score).alias("toxic_probability"),
        (model.toxic_probability(score) >= threshold).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `score_toxicity` classifies as toxic, preserving all columns."""
    prepare_workers(documents.sparkSession)
    return documents.filter(
        model.toxic_probability(model.score(F.col("text"))) < threshold
    )
