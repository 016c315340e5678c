"""Propagation of amounts through dated transfers between holders.

Processing dates sequentially would take one iteration per calendar day. Instead, transfers form a graph:
each (holder, day) with an outgoing transfer is a node, and each transfer is an edge to the receiver's
next node, or to a terminal node (a null day). Every iteration pushes all amounts along their edges and
composes consecutive edges over doubling date ranges: first within two days, then four, and so on.
The iteration count is therefore logarithmic in the date range, however the paths branch and merge.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.sources.workspace import materialize

SOURCE_NODE_KEY = ("holder", "day")
TARGET_NODE_KEY = ("receiver", "next_day")
UNBOUNDED_SPAN = 1 << 40


def propagate_amounts(
    amounts: DataFrame, transfers: DataFrame, max_growth: float = 32.0
) -> DataFrame:
    """Apply ``transfers`` (holder, receiver, day, weight) to ``amounts`` (holder, amount) and return final balances.

    Days are integers. On each transfer day, a holder's entire opening balance is split among that
    day's receivers in proportion to the positive weights. Received amounts can only be transferred
    again on a later day. Each holder has one row in ``amounts`` and at most one in the result.

    The edge count never exceeds ``max_growth`` per transfer. If a node's in-degree times out-degree would
    exceed that budget, its edges are not composed and amounts pass through it in an extra iteration.
    """
    edges = materialize(_build_edges(transfers), "routes")
    first_nodes = edges.groupBy("holder").agg(F.min("day").alias("day"))
    balances = [
        amounts.join(first_nodes, "holder", "left").select(*SOURCE_NODE_KEY, "amount")
    ]
    max_edges = max_growth * edges.count()
    while edge_count := edges.count():
        nodes = materialize(
            _build_nodes(edges, balances[-1], max_edges / edge_count), "stops"
        )
        step_result = materialize(_propagate_step(edges, nodes), "routes")
        edges = step_result.filter("day IS NOT NULL")
        balances.append(
            step_result.filter("day IS NULL")
            .select(*TARGET_NODE_KEY, "share")
            .toDF(*SOURCE_NODE_KEY, "amount")
        )

    final_balances = reduce(lambda acc, df: acc.union(df), balances).filter(
        "day IS NULL"
    )
    return final_balances.groupBy("holder").agg(F.sum("amount").alias("amount"))


def _build_edges(transfers: DataFrame) -> DataFrame:
    """Return one edge per transfer, with its target node and its share of the source node's total weight."""
    outgoing = transfers.select(*SOURCE_NODE_KEY, "weight")
    incoming = transfers.select("receiver", "day", F.lit(None).cast("double"))
    holder_days = (
        outgoing.union(incoming)
        .groupBy(*SOURCE_NODE_KEY)
        .agg(F.sum("weight").alias("given"))
    )
    later_days_window = (
        Window.partitionBy("holder")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_day = F.min(F.when(F.col("given").isNotNull(), F.col("day"))).over(
        later_days_window
    )
    targets = holder_days.select(
        F.col("holder").alias("receiver"), "day", next_day.alias("next_day")
    )

    join_keys = ["receiver", "day"]
    edges = salted_join(
        salted_join(transfers, holder_days, SOURCE_NODE_KEY),
        targets,
        join_keys,
        hot_left=HotKeys(transfers, join_keys),
    )
    return edges.select(
        *SOURCE_NODE_KEY,
        *TARGET_NODE_KEY,
        (F.col("weight") / F.col("given")).alias("share"),
    )


def _edge_span() -> Column:
    """Rank edges by the smallest aligned power-of-two day range containing them. Terminal edges are unbounded."""
    differing_bits = (
        F.col("day")
        .cast("long")
        .bitwiseXOR(F.col("next_day"))
        .bitwiseAND(UNBOUNDED_SPAN - 1)
    )
    return F.coalesce(differing_bits, F.lit(UNBOUNDED_SPAN))


def _build_nodes(edges: DataFrame, amounts: DataFrame, max_growth: float) -> DataFrame:
    """Return each node with its pending ``amount`` and whether it has an incoming edge (``is_reached``).

    Incoming edges with a span below the node's ``limit`` will be composed with its outgoing edges. The limit is
    the smallest outgoing span, or 0 if the edge count could then grow by more than a factor of ``max_growth``.
    """
    outgoing = edges.select(*SOURCE_NODE_KEY, _edge_span().alias("span"))
    incoming = edges.select(*TARGET_NODE_KEY, F.lit(True)).toDF(
        *SOURCE_NODE_KEY, "is_entry"
    )
    endpoints = outgoing.unionByName(incoming, allowMissingColumns=True).unionByName(
        amounts, allowMissingColumns=True
    )
    in_degree = F.count("is_entry").cast("double")
    out_degree = F.count("span")
    within_budget = (
        in_degree * (out_degree - 1) <= (max_growth - 1) * (in_degree + out_degree) / 2
    )
    limit = F.when(within_budget, F.min("span")).otherwise(0)
    return (
        endpoints.filter("day IS NOT NULL")
        .groupBy(*SOURCE_NODE_KEY)
        .agg(
            F.sum("amount").alias("amount"),
            (in_degree > 0).alias("is_reached"),
            limit.alias("limit"),
        )
    )


def _propagate_step(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the updated edges of nodes that are still reachable, plus propagated amounts as null-source edges."""
    hot_sources = HotKeys(edges, SOURCE_NODE_KEY)
    hot_targets = HotKeys(edges, TARGET_NODE_KEY)
    with_source = salted_join(
        edges, nodes.drop("limit"), SOURCE_NODE_KEY, hot_left=hot_sources
    )
    limits = nodes.select(*SOURCE_NODE_KEY, "limit").toDF(*TARGET_NODE_KEY, "limit")
    with_limit = salted_join(
        with_source, limits, TARGET_NODE_KEY, "left", hot_left=hot_targets
    )
    can_compose = _edge_span() < F.zeroifnull("limit")
    source_cols = [*SOURCE_NODE_KEY, "amount", "is_reached"]

    next_edges = edges.toDF(*TARGET_NODE_KEY, "far_receiver", "far_day", "far_share")
    joined = salted_join(
        with_limit.filter(can_compose),
        next_edges,
        TARGET_NODE_KEY,
        hot_left=hot_targets,
        right_repeats=True,
    )
    composed_edges = joined.select(
        *source_cols, "far_receiver", "far_day", F.col("share") * F.col("far_share")
    )
    all_edges = (
        with_limit.filter(~can_compose)
        .select(*source_cols, *TARGET_NODE_KEY, "share")
        .union(composed_edges)
    )

    edge_struct = F.when(F.col("is_reached"), F.struct(*SOURCE_NODE_KEY, "share"))
    amount_struct = F.struct(
        *(F.lit(None).alias(name) for name in SOURCE_NODE_KEY),
        (F.col("amount") * F.col("share")).alias("share"),
    )
    edges_and_amounts = all_edges.select(
        *TARGET_NODE_KEY, F.inline(F.array(edge_struct, amount_struct))
    ).filter("share IS NOT NULL")
    return edges_and_amounts.groupBy(*SOURCE_NODE_KEY, *TARGET_NODE_KEY).agg(
        F.sum("share").alias("share")
    )
