"""Contingency tables of categorical columns and chi-square tests of independence."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.special import chi_square_p
from statloom.functions.text import quoted, sql_literal


def crosstab(
    df: DataFrame, keys: Sequence[str], column: str, counts: Mapping[str, str]
) -> DataFrame:
    """Pivot `column` into per-level counts for each group. `counts` maps each output column to the level it counts."""
    return df.groupBy(*keys).agg(
        *(
            F.count_if(F.col(column) == level).alias(name)
            for name, level in counts.items()
        )
    )


def crosstabs(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    column: str,
    counts: Mapping[str, str],
) -> DataFrame:
    """Cross-tabulate every variable in `levels`, returning `(keys, node, level, counts...)` including empty cells.

    All cells of a group are aggregated in one wide row, so only one row per task and group is shuffled.
    """

    def build_cell_sql(node: str, level: str) -> str:
        predicate = f"{quoted(node)} = {sql_literal(level)}"
        aggs = (
            f"count_if({predicate} and {quoted(column)} = {sql_literal(value)})"
            for value in counts.values()
        )
        return f"struct({sql_literal(node)}, {sql_literal(level)}, {', '.join(aggs)})"

    cells_sql = ", ".join(
        build_cell_sql(node, level)
        for node, node_levels in levels.items()
        for level in node_levels
    )
    wide_df = df.groupBy(*keys).agg(F.expr(f"array({cells_sql}) as cells"))
    return wide_df.select(*keys, F.inline("cells")).toDF(
        *keys, "node", "level", *counts
    )


def chi_square_tests(cell_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run Pearson's test on each table of non-empty cells `(keys, a, b, n)`, with Yates' correction for 2x2 tables.

    Returns `(keys, n, statistic, df, p_value)`; the last three are null if either variable has fewer than two levels.
    """
    observed, total, row_sum, col_sum = (
        F.col(name).cast("double") for name in ("n", "total", "row", "column")
    )
    expected = row_sum * col_sum / total
    corrected = F.greatest(F.abs(observed - expected) - 0.5, F.lit(0.0))
    # All four cells of a 2x2 table deviate equally from their expected counts, so any one of them gives the statistic.
    yates = F.try_divide(
        corrected**2 * total**3,
        row_sum * (total - row_sum) * col_sum * (total - col_sum),
    )
    table_stats = (
        cell_counts.repartition(*keys)
        .withColumns(
            {
                "total": F.sum("n").over(Window.partitionBy(*keys)),
                "row": F.sum("n").over(Window.partitionBy(*keys, "a")),
                "column": F.sum("n").over(Window.partitionBy(*keys, "b")),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("filled"),
            # Proportions within a row sum to 1, so summing them over the table gives the number of rows.
            F.round(F.sum(observed / row_sum)).cast("int").alias("rows"),
            F.round(F.sum(observed / col_sum)).cast("int").alias("columns"),
            F.sum((observed - expected) ** 2 / expected).alias("pearson"),
            F.sum(expected).alias("expected"),
            F.max(yates).alias("yates"),
        )
    )
    dof = F.nullif((F.col("rows") - 1) * (F.col("columns") - 1), F.lit(0))
    # An empty cell contributes its expected count.
    empty = F.when(
        F.col("filled") < F.col("rows") * F.col("columns"),
        F.col("n") - F.col("expected"),
    ).otherwise(0.0)
    statistic = F.when(dof == 1, F.col("yates")).when(dof > 1, F.col("pearson") + empty)
    results = table_stats.select(
        *keys, "n", statistic.alias("statistic"), dof.alias("df")
    )
    return results.withColumn("p_value", chi_square_p(F.col("statistic"), F.col("df")))


def independence_tests(
    df: DataFrame, columns: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Test every pair of categorical columns for independence in one scan, using rows where both are non-null.

    Returns `(node_a, node_b, n, statistic, df, p_value, dependent)` with `node_a` alphabetically first.
    """
    names = sorted(columns)
    pairs_sql = ", ".join(
        f"struct({i} as i, {j} as j)"
        for i, j in itertools.combinations(range(len(names)), 2)
    )
    pairs = F.inline(F.expr(f"array({pairs_sql})"))
    cell_counts = (
        df.groupBy(*names)
        .count()
        .select(F.array(*names).alias("levels"), "count", pairs)
        .select(
            "i",
            "j",
            F.get("levels", "i").alias("a"),
            F.get("levels", "j").alias("b"),
            "count",
        )
        .dropna()
        .groupBy("i", "j", "a", "b")
        .agg(F.sum("count").alias("n"))
    )
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(pairs)
    return all_pairs.join(
        chi_square_tests(cell_counts, ["i", "j"]), ["i", "j"], "left"
    ).select(
        F.get(F.lit(names), "i").alias("node_a"),
        F.get(F.lit(names), "j").alias("node_b"),
        F.coalesce("n", F.lit(0)).alias("n"),
        *("statistic", "df", "p_value"),
        (F.col("p_value") < alpha).alias("dependent"),
    )
