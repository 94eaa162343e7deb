"""Graph analysis of customers linked by shared loans or customer id changes.

A loan's holders are never expanded into all pairs. Each holder has one edge to the loan or to its
first holder, so the graph is no larger than the holdings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.flags import is_raised
from firstdue.functions.ids import clean_id
from firstdue.operators.graph import (
    connected_components,
    follow_pointers,
    nearest_source,
)
from firstdue.operators.rows import max_row_per_key
from firstdue.operators.skew import HotKeys, sample_keys, skew_aware_join
from firstdue.sources.scratch import materialize

# Number of risk propagation iterations between checkpoints that truncate the lineage.
CHECKPOINT_INTERVAL = 5


def get_distinct_holdings(snapshots: DataFrame, hot_loans: HotKeys) -> DataFrame:
    """Return distinct holdings with non-null ids, plus the loan's `holders` and `first_holder`."""
    holdings = (
        snapshots.filter(all_not_null(*HOLDING_KEYS)).select(HOLDING_KEYS).distinct()
    )
    loan_stats = holdings.groupBy("loan_id").agg(
        F.count("*").alias("holders"), F.min("customer_id").alias("first_holder")
    )
    return skew_aware_join(holdings, loan_stats, ["loan_id"], hot=hot_loans)


def get_never_payers(mart: DataFrame) -> DataFrame:
    """Return the distinct customers with a never-paid loan, with `never_payer` set to 1."""
    customers = mart.filter(is_raised("never_pay")).select("customer_id").distinct()
    return customers.withColumn("never_payer", F.lit(1))


def find_ring_members(holdings: DataFrame) -> DataFrame:
    """Return customers who share a loan, with their connected component's min id as `ring_id`."""
    edges = (
        holdings.filter(_is_shared())
        .select("customer_id", "first_holder")
        .toDF("a", "b")
    )
    return connected_components(edges).toDF("customer_id", "ring_id")


def holder_rings(members: DataFrame, never_payers: DataFrame) -> DataFrame:
    """Add the ring's size and never-payer count to each ring member."""
    ring_stats = (
        members.join(never_payers, "customer_id", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_size"),
            F.count("never_payer").alias("never_pay_members"),
        )
    )
    hot_rings = HotKeys.find(sample_keys(members), ["ring_id"])
    return skew_aware_join(members, ring_stats, ["ring_id"], hot=hot_rings).select(
        "customer_id", *ring_stats.columns
    )


def never_pay_distance(holdings: DataFrame, never_payers: DataFrame) -> DataFrame:
    """Return each connected customer's nearest never-payer and the distance in shared-loan hops."""

    def build_node(id_col: str) -> Column:
        return F.struct(
            F.lit(id_col == "loan_id").alias("is_loan"), F.col(id_col).alias("id")
        )

    edges = (
        holdings.filter(_is_shared())
        .select(build_node("customer_id"), build_node("loan_id"))
        .toDF("a", "b")
    )
    nearest = nearest_source(
        edges, never_payers.select(build_node("customer_id").alias("node"))
    )
    return nearest.filter(~F.col("node.is_loan")).select(
        F.col("node.id").alias("customer_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        F.col("source.id").alias("nearest_id"),
    )


def risk_propagation(
    holdings: DataFrame,
    never_payers: DataFrame,
    passes: int = 15,
    seed_weight: float = 0.15,
) -> DataFrame:
    """Propagate never-pay risk over shared loans, scoring every customer from 0 to 1.

    Each iteration sets a loan's score to the mean of its holders' scores, then blends each
    customer's own flag with the mean score of their loans. Only customers who share a loan are
    included in the iterations, since no other scores can change. A customer's single-holder loans
    are collapsed into one edge, weighted by their count.
    """
    sole_loan_id = F.when(~_is_shared(), F.col("loan_id"))
    customers = materialize(
        holdings.groupBy("customer_id")
        .agg(
            F.count("*").alias("loans"),
            F.count(sole_loan_id).alias("sole_loans"),
            F.min(sole_loan_id).alias("stand_in"),
        )
        .join(never_payers, "customer_id", "left")
        .fillna({"never_payer": 0})
    )
    linked_customers = customers.filter(F.col("loans") > F.col("sole_loans"))
    shared_holdings = holdings.filter(_is_shared())
    hot_loans, hot_customers = (
        HotKeys.find(sample_keys(shared_holdings), [key]) for key in HOLDING_KEYS
    )
    shared_edges = skew_aware_join(
        shared_holdings, linked_customers, ["customer_id"], hot=hot_customers
    ).select(*HOLDING_KEYS, "never_payer", F.lit(1).alias("weight"))
    sole_edges = linked_customers.filter(all_not_null("stand_in")).select(
        "stand_in", "customer_id", "never_payer", "sole_loans"
    )
    edges = materialize(shared_edges.union(sole_edges))
    mean_loan_score = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    blended_score = (
        seed_weight * F.max("never_payer") + (1 - seed_weight) * mean_loan_score
    )
    seed_score = F.col("never_payer").cast("double")
    scores = linked_customers.select("customer_id", seed_score.alias("score"))
    for iteration in range(passes):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        holder_scores = skew_aware_join(
            edges, scores, ["customer_id"], hot=hot_customers
        )
        loan_scores = holder_scores.groupBy("loan_id").agg(
            F.avg("score").alias("value")
        )
        scored_edges = skew_aware_join(edges, loan_scores, ["loan_id"], hot=hot_loans)
        scores = scored_edges.groupBy("customer_id").agg(blended_score.alias("score"))
    return customers.join(scores, "customer_id", "left").select(
        "customer_id", "never_payer", F.coalesce("score", seed_score).alias("score")
    )


def get_customer_id_changes(
    raw_history: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Return the old id (`node`), date and new id (`next`) of each history row that changes ids."""
    old_id, new_id = (
        clean_id(id_col, config.id_noise)
        for id_col in ("customer_id", "customer_id_new")
    )
    # Compare the raw strings first so that nearly all rows skip parsing both ids.
    raw_ids_differ = F.col("customer_id") != F.col("customer_id_new")
    id_changes = raw_history.filter(raw_ids_differ & (old_id != new_id))
    return id_changes.select(old_id.alias("node"), "obs_date", new_id.alias("next"))


def resolve_customer_successors(
    raw_history: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Resolve each changed customer id to its latest successor and the final id in its chain."""
    id_changes = get_customer_id_changes(raw_history, config).filter(
        all_not_null("obs_date")
    )
    pointers = max_row_per_key(id_changes, ["node"], ["obs_date", "next"]).drop(
        "obs_date"
    )
    return follow_pointers(pointers).select(
        F.col("node").alias("customer_id"),
        F.col("next").alias("successor_id"),
        F.col("end").alias("final_id"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("in_loop"),
    )


def never_payer_aliases(id_changes: DataFrame, never_payers: DataFrame) -> DataFrame:
    """Find customer ids that belong to a never-payer but have no never-paid loan themselves.

    All ids connected by `id_changes` are treated as one person, including through cycles and
    superseded ids. `person_id` is the smallest id in the connected component, and `never_payer_id`
    is the smallest with a never-paid loan.
    """
    edges = id_changes.select("node", "next").distinct().toDF("a", "b")
    components = connected_components(edges).toDF("customer_id", "person_id")
    customer_ids = materialize(components.join(never_payers, "customer_id", "left"))
    is_never_payer = all_not_null("never_payer")
    never_payer_ids = (
        customer_ids.filter(is_never_payer).groupBy("person_id").min("customer_id")
    )
    return skew_aware_join(
        customer_ids.filter(~is_never_payer),
        never_payer_ids.toDF("person_id", "never_payer_id"),
        ["person_id"],
        hot=HotKeys.find(sample_keys(customer_ids), ["person_id"]),
    ).select("customer_id", "person_id", "never_payer_id")


def _is_shared() -> Column:
    return F.col("holders") > 1
