"""Subscription renewal chains, linking terms where one ends on the day the next starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tallyfall.functions.frames import union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.sources.scratch import materialize

_RENEWAL_JOIN_KEYS = ["account_id", "day"]


def build_subscription_chains(subscriptions: DataFrame) -> DataFrame:
    """Return each subscription with its predecessor, chain root, depth and chain start date.

    All terms of an account that start on the same day share a predecessor. Chains are therefore resolved
    on a predecessor lookup table with one row per account and end date, then joined back to the subscriptions.
    This limits the lookup to one row per day for each account, however many subscriptions it has.
    """
    terms = subscriptions.selectExpr(
        "subscription_id", "account_id", "start_date as day"
    )
    linked_terms = lookup_join(
        terms,
        _resolve_chain_roots(_find_predecessors(subscriptions)),
        _RENEWAL_JOIN_KEYS,
        spread_by="subscription_id",
    )
    return linked_terms.select(
        "subscription_id",
        "account_id",
        "predecessor_id",
        coalesce("reached_id", "subscription_id").alias("root_id"),
        coalesce_zero("links").alias("depth"),
        coalesce("reached_day", "day").alias("chain_start_date"),
    )


def _find_predecessors(subscriptions: DataFrame) -> DataFrame:
    """Return the lowest subscription id per account and end date, along with that term's start date."""
    return (
        subscriptions.filter("account_id is not null and start_date < end_date")
        .groupBy("account_id", col("end_date").alias("day"))
        .agg(F.min(struct("subscription_id", "start_date")).alias("term"))
        .selectExpr(
            *_RENEWAL_JOIN_KEYS,
            "term.subscription_id as predecessor_id",
            "term.subscription_id as reached_id",
            "term.start_date as reached_day",
            "1 as links",
            "false as at_root",
        )
    )


def _resolve_chain_roots(predecessors: DataFrame) -> DataFrame:
    """Resolve chain roots by pointer jumping.

    Each iteration doubles the distance traversed, so n links take about log2(n) iterations, and materializes
    only the rows that were still unresolved. Dates strictly decrease along a chain, so the loop terminates.
    """
    unresolved = materialize(predecessors, "chains")
    resolved = []
    while True:
        ancestors = union_all([unresolved, *resolved]).select(
            "account_id",
            col("day").alias("reached_day"),
            struct("reached_id", "reached_day", "links", "at_root").alias("onward"),
        )
        updated = unresolved.join(
            ancestors, ["account_id", "reached_day"], "left"
        ).selectExpr(
            *_RENEWAL_JOIN_KEYS,
            "predecessor_id",
            "coalesce(onward.reached_id, reached_id) as reached_id",
            "coalesce(onward.reached_day, reached_day) as reached_day",
            "links + coalesce(onward.links, 0) as links",
            "coalesce(onward.at_root, true) as at_root",
        )
        updated = materialize(updated, "chains")
        resolved.append(updated.filter("at_root"))
        unresolved = updated.filter("not at_root")
        if unresolved.isEmpty():
            return union_all(resolved)
