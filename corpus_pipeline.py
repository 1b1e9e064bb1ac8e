"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the `documents` schema and drop any extra columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import jobs
from statloom.llm.repeats import remove_repeats
from statloom.llm.simhash import drop_near_duplicates
from statloom.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from statloom.llm.texts import WORD_PATTERN
from statloom.llm.toxicity import drop_toxic
from statloom.runtime import spread
from statloom.sources.store import ResultStore


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop all documents it classifies as toxic."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(spread(docs), jobs.fit_toxicity(spark, docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        spread(docs.select(*DOCUMENT_COLUMNS)),
        jobs.SHINGLE_WORDS,
        jobs.MAX_BIT_DISTANCE,
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left with no words as a result."""
    deduped = remove_repeats(docs, jobs.REPEAT_BYTES, carry=("lang", "source"))
    return _recompute_n_chars(
        deduped.filter((F.size("spans") == 0) | F.col("text").rlike(WORD_PATTERN))
    )


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights: one row per sampled document per epoch, trimmed to the words used."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(jobs.mix_by_rank(docs).excerpts(docs))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenise every row and pack the resulting pieces, with their token ids, into training sequences."""
    return jobs.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_weights),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written as Parquet under `out_dir` (the shared
    directory by default) and read back as the next stage's input."""
    store = ResultStore(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
