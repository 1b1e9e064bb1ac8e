"""Jobs that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.embeddings import group_similar_embeddings
from statloom.llm.fertility import apply_quality_rules
from statloom.llm.licences import scan_licences
from statloom.llm.mixing import Mixture, mix_sources
from statloom.llm.packing import tokenize_into_pieces, pack_pieces, compute_shard_count
from statloom.llm.page_templates import extract_main_text
from statloom.llm.repeats import remove_repeats
from statloom.llm.simhash import group_by_simhash
from statloom.llm.tables import read_corpus_table
from statloom.llm.toxicity import SeverityModel, build_training_set, score_toxicity
from statloom.llm.vocabularies import resolve_vocabulary_path
from statloom.llm.warc_reader import read_warc
from statloom.llm.warc_writer import PAGE_ID_HEADER, payload_digest, write_warc
from statloom.runtime import materialize, new_shared_path, spread

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_BYTES = 50
MIN_COSINE = 0.93


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(spread(read_corpus_table(spark, data_dir, "pages")))


def fit_toxicity(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> SeverityModel:
    """Fit a three-grade severity model. The labels are binary, so toxic texts are graded mild or severe by density."""
    grades = read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    return build_training_set(documents, grades).graded_by_density().fit()


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(spread(documents), fit_toxicity(spark, documents, data_dir))


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute word, symbol, repetition and tokeniser metrics, and flag the documents that pass the quality rules."""
    vocab_paths = [
        resolve_vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    return apply_quality_rules(load_documents(spark, data_dir), vocab_paths)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark one vector per cluster to keep."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def mix_by_rank(documents: DataFrame) -> Mixture:
    """Build a corpus-sized mixture, assigning `SOURCE_WEIGHTS` round-robin to the sources in name order."""

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(documents, assign_weights, max_epochs=MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when sources are mixed to their target weights."""
    return mix_by_rank(read_corpus_table(spark, data_dir, "documents")).usage()


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record and payload metadata."""
    archive_dir = (
        f"{out_dir}/archives" if out_dir else new_shared_path(spark, "archives")
    )
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archived_pages(read_warc(spark, archive_dir))


def archived_pages(records: DataFrame) -> DataFrame:
    """Return each record's page id, payload size and digest, resolving revisits to their original response."""
    metadata = materialize(
        records.select(
            F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
            "record_type",
            F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias(
                "response_id"
            ),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = metadata.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    revisits = revisits.join(originals.hint("merge"), "response_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenise and pack documents, returning each piece's position, token id checksum and, if `with_ids`, token ids."""
    pieces = tokenize_into_pieces(
        spread(documents),
        resolve_vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    pieces = pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *["ids"] * with_ids,
    )
    return pack_pieces(pieces, compute_shard_count(documents), SEQUENCE_TOKENS)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit decreasing."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier documents, and hash the remaining text."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = group_by_simhash(
        load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


JOBS = (
    page_main_text,
    toxicity_severity,
    fertility_quality,
    licence_scan,
    embedding_duplicates,
    source_mix,
    warc_round_trip,
    sequence_packing,
    repeated_passages,
    simhash_duplicates,
)
