"""Groups of accounts that seem to be run by one party, and the money they move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.graph import identity_components

SIDES = ["inside", "sent", "received"]


def ring_members(links: DataFrame, max_share: int = 100) -> DataFrame:
    """``account`` and ``ring_id``, the ring's smallest account, for accounts that a chain of
    shared identifiers joins with another. ``links`` holds distinct ``account``, ``kind``,
    ``identifier``; identifiers of more than ``max_share`` accounts join nobody."""
    groups = identity_components(links, max_share)
    return groups.where("component_size > 1").select("account", F.col("component_id").alias("ring_id"))


def ring_report(members: DataFrame, transfer_events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Each ring of ``members`` with its size, its accounts in ``blocklist`` and its transfers
    between two different accounts: inside the ring, sent out of it and received by it.

    Transfers are summed per pair of accounts first, so a busy account is looked up once
    for each of its partners. A number that several pairs carry still counts once per ring.
    """
    ends = ["source_account", "destination_account"]
    transfers = (
        transfer_events.select("number_of_transfer", *ends, "transaction_amount")
        .where("source_account != destination_account").distinct()
    )
    rings = {end: members.select(F.col("account").alias(end), F.col("ring_id").alias(f"{end}_ring")) for end in ends}
    pairs = transfers.select(*ends).distinct().join(rings[ends[0]], ends[0], "left").join(rings[ends[1]], ends[1], "left")
    source, destination = F.col("source_account_ring"), F.col("destination_account_ring")
    roles = F.when(source == destination, F.array(F.struct(source.alias("ring_id"), F.lit("inside").alias("side")))).otherwise(
        F.array(
            F.struct(source.alias("ring_id"), F.lit("sent").alias("side")),
            F.struct(destination.alias("ring_id"), F.lit("received").alias("side")),
        )
    )
    sides = pairs.select(*ends, F.explode(roles).alias("role")).select(*ends, "role.*").where("ring_id is not null")
    # One row per number first: a distinct count of a busy ring is then a plain sum.
    numbers = transfers.join(sides, ends).groupBy("ring_id", "side", "number_of_transfer").agg(
        F.sum(F.col("transaction_amount").cast("decimal(28,2)")).alias("amount")
    )
    moved = numbers.groupBy("ring_id").agg(
        *[F.count_if((F.col("side") == s) & F.col("number_of_transfer").isNotNull()).alias(f"n_{s}") for s in SIDES],
        *[F.sum(F.when(F.col("side") == s, F.col("amount"))).cast("decimal(38,2)").alias(f"amount_{s}") for s in SIDES],
    )
    blocked = blocklist.select(F.col("account_number").alias("account"), F.lit(1).alias("blocked")).distinct()
    sizes = members.join(blocked, "account", "left").groupBy("ring_id").agg(
        F.count("*").alias("n_accounts"), F.count("blocked").alias("n_malicious")
    )
    known = sizes.join(moved, "ring_id", "left").na.fill(0, [f"n_{s}" for s in SIDES])
    amounts = {f"amount_{s}": F.coalesce(f"amount_{s}", F.lit(0).cast("decimal(38,2)")) for s in SIDES}
    return known.withColumns(amounts).select(
        "ring_id", "n_accounts", "n_malicious", *[f"{what}_{s}" for s in SIDES for what in ("n", "amount")]
    )
