"""Streaming job that updates cell intensities as images arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.pixels import detect_cells
from statloom.operators.spatial.patterns import POOLED
from statloom.plans.catalog import job
from statloom.plans.microscopy.images import (
    PIXELS_PER_UNIT,
    point_table,
    readable,
    unreadable,
)
from statloom.plans.microscopy.slides import STRAINS
from statloom.runtime import materialize
from statloom.sources.store import ResultStore
from statloom.streaming.batches import (
    BatchTable,
    process_available_batches,
    stream_table,
)

# Areas are stored as integer pixel counts so that totals do not depend on batch order.
TOTAL_SCHEMA = "month string, mark string, images bigint, pixels bigint, n bigint"


def _monthly_increments(detections_df: DataFrame) -> DataFrame:
    """Return each readable image's contribution to the monthly totals, independent of the session time zone."""
    date_expr = "date_from_unix_date(int(floor(unix_seconds(captured_at) / 86400)))"
    count_exprs = [
        f"'{name}', size(filter(strain, s -> s = {strain}))"
        for strain, name in STRAINS.items()
    ]
    count_exprs.append(f"'{POOLED}', size(strain)")
    return readable(detections_df).selectExpr(
        f"coalesce(date_format({date_expr}, 'yyyy-MM'), 'unknown') as month",
        "1L as images",
        "bigint(columns) * rows as pixels",
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) as (mark, n)",
    )


@job
def stream_image_intensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract cell points from new images, update the monthly intensity per strain and return the final totals.

    The state store retains every `image_id`, so re-uploaded images are deduplicated however late they arrive.
    """
    store = ResultStore(spark, out_dir)
    detections_df = detect_cells(stream_table(store, data_dir, "micrographs"))
    rejects_sink = BatchTable(
        store, "streamed_unreadable_images", unreadable(detections_df).schema.toDDL()
    )
    points_sink = BatchTable(
        store, "streamed_image_points", point_table(detections_df).schema.toDDL()
    )
    totals_sink = BatchTable(store, "streamed_monthly_totals", TOTAL_SCHEMA)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        df = materialize(df)
        rejects_sink.put(batch_id, unreadable(df))
        points_sink.put(batch_id, point_table(df))
        grouped = (
            totals_sink.snapshot(before=batch_id)
            .unionByName(_monthly_increments(df))
            .groupBy("month", "mark")
        )
        totals_sink.put(
            batch_id,
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("images", "pixels", "n"))
            ),
        )

    process_available_batches(detections_df, store, "image_intensity", process_batch)
    area = F.col("pixels") / PIXELS_PER_UNIT**2
    intensity = F.col("n") / area
    return totals_sink.snapshot().select(
        "month", "mark", "images", area.alias("area"), "n", intensity.alias("intensity")
    )
