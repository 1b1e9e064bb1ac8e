"""Streaming jobs that update the heart study as exams and patient scenarios arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.networks.counts import cell_counts
from statloom.operators.networks.parameters import describe_tables, fit_tables
from statloom.plans.catalog import job
from statloom.plans.heart.exams import HEART, discretize_exams
from statloom.plans.heart.risk import (
    predict_disease_risk,
    fit_expert_network,
    quarantine_invalid_graphs,
)
from statloom.plans.heart.structure import load_graphs
from statloom.sources.store import ResultStore
from statloom.streaming.batches import (
    BatchTable,
    process_available_batches,
    stream_table,
)

TABLE_SCHEMA = (
    "net string, node string, parent_levels string, level string, n bigint, p double"
)
ANSWER_SCHEMA = "query_id bigint, asked_at timestamp, status string, p_disease double"


@job
def stream_probability_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each candidate network's conditional probability tables (CPTs) and return the final snapshot.

    The state is bounded at one count per combination of levels, so late exams are never dropped. Each micro-batch adds
    to the previous batch's snapshot of the counts, which makes replays idempotent.
    """
    store = ResultStore(spark, out_dir)
    graphs = quarantine_invalid_graphs(load_graphs(spark, data_dir), store)
    exams_df = discretize_exams(stream_table(store, data_dir, "heart_exams"))
    incomplete_sink = BatchTable(
        store, "streamed_incomplete_exams", exams_df.schema.toDDL()
    )
    counts_sink = BatchTable(store, "streamed_exam_counts", "key bigint, n bigint")
    cpt_sink = BatchTable(store, "streamed_probability_tables", TABLE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incomplete_sink.put(batch_id, batch_df.filter(~F.col("complete")))
        combined_df = counts_sink.snapshot(before=batch_id).unionByName(
            cell_counts(batch_df, HEART)
        )
        counts_df = counts_sink.put(
            batch_id, combined_df.groupBy("key").agg(F.sum("n").alias("n"))
        )
        cpt_sink.put(
            batch_id, describe_tables(fit_tables(counts_df, graphs, HEART), HEART)
        )

    process_available_batches(exams_df, store, "probability_tables", process_batch)
    return cpt_sink.snapshot()


@job
def stream_scenario_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of patient scenarios with the expert network and return the predictions.

    The output is keyed by `query_id`. Duplicate requests are identical and get the same prediction, so an upsert only
    has to insert IDs that are not in the state store. There is no watermark because duplicates can arrive at any time.
    """
    store = ResultStore(spark, out_dir)
    risk_df = predict_disease_risk(
        stream_table(store, data_dir, "evidence_queries"),
        fit_expert_network(spark, data_dir),
    )
    risk_sink = BatchTable(store, "streamed_scenario_risk", ANSWER_SCHEMA)
    process_available_batches(
        risk_df.drop("net"),
        store,
        "scenario_risk",
        lambda df, batch_id: risk_sink.put(batch_id, df),
    )
    return risk_sink.increments()
