"""Validation, editing and comparison of directed graphs stored as table rows.

A graph table has one row per `net`, whose `parents` array holds each node's parents as a subset bitmask.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.arrays import literal_array
from statloom.operators.networks.domain import Domain
from statloom.runtime import local_frame, materialize

ARC_SCHEMA = "net string, src string, dst string"
# Target number of graphs along each side of a comparison matrix tile.
GRAPHS_PER_TILE = 256

Arc = tuple[str, str]


def arc_table(spark: SparkSession, nets: Mapping[str, Iterable[Arc]]) -> DataFrame:
    return local_frame(
        spark,
        [(net, src, dst) for net, arcs in nets.items() for src, dst in arcs],
        ARC_SCHEMA,
    )


def parents_to_arcs(parents: Sequence[int], domain: Domain) -> list[Arc]:
    return sorted(
        (src, dst)
        for dst, mask in zip(domain.nodes, parents)
        for src in domain.members(mask)
    )


def graph_table(spark: SparkSession, nets: Mapping[str, Sequence[int]]) -> DataFrame:
    """Build a graph table from in-memory parent masks. The graphs are assumed to be acyclic."""
    rows = [(net, list(parents)) for net, parents in nets.items()]
    return local_frame(spark, rows, "net string, parents array<bigint>")


def read_graphs(arcs: DataFrame, domain: Domain) -> DataFrame:
    """Deduplicate an arc table `(net, src, dst)` and aggregate it into `(net, parents, n_arcs, reason)`.

    `reason` is null for a valid graph, and otherwise `unknown_node` or `cycle`.
    """
    indexed = arcs.select("net", "src", "dst").distinct()
    indexed = indexed.withColumns(
        {name: domain.index_of(F.col(name)) for name in ("src", "dst")}
    )
    masks = ", ".join(
        f"coalesce(bit_or(if(dst = {i}, shiftleft(1L, src), 0L)), 0L)"
        for i in range(len(domain.nodes))
    )
    graphs = indexed.groupBy("net").agg(
        F.expr(f"array({masks})").alias("parents"),
        F.count("*").cast("int").alias("n_arcs"),
        F.expr("bool_or(src is null or dst is null)").alias("unknown"),
    )
    reason = F.when(F.col("unknown"), "unknown_node").when(
        ~is_acyclic(F.col("parents"), domain), "cycle"
    )
    return materialize(
        graphs.select("net", "parents", "n_arcs", reason.alias("reason"))
    )


def valid_graphs(graphs: DataFrame) -> DataFrame:
    return graphs.filter(F.col("reason").isNull()).select("net", "parents")


def families(graphs: DataFrame, domain: Domain) -> DataFrame:
    """Return one row per net and node `index`, with the subsets `parents` and `family` (the node and its parents),
    the node's cardinality `r` and its number of parent configurations `q`."""
    return (
        graphs.select("net", F.posexplode("parents").alias("index", "parents"))
        .withColumn("family", F.col("parents").bitwiseOR(_bit(F.col("index"))))
        .withColumns(
            {
                "r": F.get(literal_array(domain.sizes, "int"), "index"),
                "q": domain.combinations_of("parents"),
            }
        )
    )


def _bit(index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), index)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def arc_count(parents: Column) -> Column:
    return _sum(F.transform(parents, lambda mask: F.bit_count(mask))).cast("int")


def is_acyclic(parents: Column, domain: Domain) -> Column:
    """Check that a graph is acyclic: a topological traversal, visiting parents first, must reach every node."""

    def visit(seen: Column, _: Column) -> Column:
        return _sum(
            F.transform(
                parents,
                lambda mask, i: F.when(
                    mask.bitwiseAND(seen) == mask, _bit(i)
                ).otherwise(0),
            )
        )

    return F.aggregate(parents, F.lit(0).cast("long"), visit) == domain.everything


def apply_edits(
    parents: Column, edits: Column, domain: Domain, skip_problems: bool = False
) -> Column:
    """Apply an array of `(op, src, dst)` edits in order, where `op` is `drop` or `reverse`.

    Returns a struct of the edited `parents` and a `status`: `ok`, `bad_edit` (a malformed edit or a missing arc) or
    `cycle`. Stops at the first invalid edit, or skips invalid edits if `skip_problems` is set.
    """

    def make_state(status: str, graph: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), graph.alias("parents"))

    def apply_edit(state: Column, edit: Column) -> Column:
        graph = state["parents"]
        src = edit["src"]
        dst = edit["dst"]
        is_reversal = edit["op"] == "reverse"
        is_valid = edit["op"].isin("drop", "reverse") & (
            F.get(graph, dst).bitwiseAND(_bit(src)) != 0
        )
        edited = F.transform(
            graph,
            lambda m, i: F.when(i == dst, m - _bit(src))
            .when(is_reversal & (i == src), m + _bit(dst))
            .otherwise(m),
        )
        return (
            F.when(state["status"] != "ok", state)
            .when(
                ~F.coalesce(is_valid, F.lit(False)),
                state if skip_problems else make_state("bad_edit", graph),
            )
            .when(
                is_reversal & ~is_acyclic(edited, domain),
                state if skip_problems else make_state("cycle", graph),
            )
            .otherwise(make_state("ok", edited))
        )

    def encode_edit(edit: Column) -> Column:
        return F.struct(
            edit["op"].alias("op"),
            *(domain.index_of(edit[name]).alias(name) for name in ("src", "dst")),
        )

    initial_state = make_state("ok", parents)
    return F.coalesce(
        F.aggregate(F.transform(edits, encode_edit), initial_state, apply_edit),
        initial_state,
    )


def format_arcs(parents: Column, domain: Domain, flipped: bool = False) -> Column:
    """Format a graph's arcs as sorted 'src>dst' strings, reversing each arc if `flipped` is set."""

    def format_incoming_arcs(mask: Column, child: Column) -> Column:
        sources = F.filter(domain.names(), lambda _, i: mask.bitwiseAND(_bit(i)) != 0)
        dst = domain.name_of(child)
        return F.transform(
            sources,
            lambda src: F.concat_ws(">", *((dst, src) if flipped else (src, dst))),
        )

    return F.array_sort(F.flatten(F.transform(parents, format_incoming_arcs)))


def compare_graphs(graphs: DataFrame, domain: Domain) -> DataFrame:
    """Compare all pairs of graphs. Returns `(net_a, net_b, shared, reversed, only_a, only_b, hamming)`.

    `hamming` counts the node pairs that are adjacent in only one of the two graphs. The output needs every pair, so
    the comparison matrix is partitioned into tiles of bounded size, and each graph is replicated to the tiles in its
    row and column.
    """
    num_bands = graphs.count() // GRAPHS_PER_TILE + 1
    replicated = graphs.select(
        "net",
        format_arcs(F.col("parents"), domain).alias("arcs"),
        format_arcs(F.col("parents"), domain, flipped=True).alias("flipped"),
        F.pmod(F.hash("net"), F.lit(num_bands)).alias("band"),
        F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))).alias("other_band"),
    )
    left = replicated.toDF("net_a", "arcs_a", "flipped_a", "row", "column")
    right = replicated.toDF("net_b", "arcs_b", "flipped_b", "column", "row")
    comparisons = (
        left.join(right, ["row", "column"])
        .filter(F.col("net_a") < F.col("net_b"))
        .select(
            "net_a",
            "net_b",
            F.array_sort(F.array_intersect("arcs_a", "arcs_b")).alias("shared"),
            F.array_sort(F.array_intersect("arcs_a", "flipped_b")).alias("reversed"),
            F.array_sort(
                F.array_except("arcs_a", F.concat("arcs_b", "flipped_b"))
            ).alias("only_a"),
            F.array_sort(
                F.array_except("arcs_b", F.concat("arcs_a", "flipped_a"))
            ).alias("only_b"),
        )
    )
    return comparisons.withColumn("hamming", F.size("only_a") + F.size("only_b"))
