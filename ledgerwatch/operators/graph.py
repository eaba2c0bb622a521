"""Analytics over the fraud graph, as DataFrame joins and aggregations.

Iterative algorithms (connected components, chain lengths, random walks)
run as a loop of Spark jobs on the driver; each round is a distributed
join-and-aggregate, and the state is checkpointed to the shared checkpoint
folder every round so lineage stays short and a lost executor only costs
the current round.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.transfers import NUMBER

DAY_US = 86_400_000_000
#: Edges that one task of a random walk holds in place, about.
EDGES_PER_TASK = 500_000
#: So many results of rounds are put together before they become one table.
MOST_PARTS = 50
#: Rows that meet in the search for chains: a transfer where it arrives, and where it is sent,
#: which looks for arrivals in its own time bucket and in the one before.
ARRIVAL, SAME_BUCKET, BUCKET_BEFORE = range(3)


def vertex_table(edge_tables: list[DataFrame]) -> DataFrame:
    """Implicit vertices of the edge tables with degrees and first/last appearance.

    A table may hold equal edges once: ``edge_rows`` then counts them, and
    ``last_timestamp`` is the latest of their times, ``timestamp`` the earliest.
    """
    ends = None
    for edges in edge_tables:
        n = F.col("edge_rows") if "edge_rows" in edges.columns else F.lit(1).cast("bigint")
        last = F.col("last_timestamp" if "last_timestamp" in edges.columns else "timestamp").alias("last")
        none = F.lit(0).cast("bigint")
        out_end = edges.select(
            F.col("src_type").alias("vertex_type"), F.col("src").alias("vertex_id"),
            n.alias("o"), none.alias("i"), "timestamp", last,
        )
        in_end = edges.select(
            F.col("dst_type").alias("vertex_type"), F.col("dst").alias("vertex_id"),
            none.alias("o"), n.alias("i"), "timestamp", last,
        )
        both = out_end.unionByName(in_end)
        ends = both if ends is None else ends.unionByName(both)
    return (
        ends.where(F.col("vertex_id").isNotNull())
        .groupBy("vertex_type", "vertex_id")
        .agg(
            F.sum("o").cast("bigint").alias("out_degree"),
            F.sum("i").cast("bigint").alias("in_degree"),
            F.min("timestamp").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def identity_links(ip_info: DataFrame, card_info: DataFrame, account_info: DataFrame) -> DataFrame:
    """Distinct (kind, identifier, account) links between accounts and identifiers."""
    links = [
        ip_info.select(F.lit("ip").alias("kind"), F.col("IP_event").alias("identifier"), F.col("account_ID").alias("account")),
        card_info.select(
            F.lit("card").alias("kind"),
            F.replace(F.col("credit_card_number"), F.lit(" "), F.lit("")).alias("identifier"),
            F.col("account_number").alias("account"),
        ),
        account_info.select(
            F.lit("email").alias("kind"),
            F.lower(F.trim(F.col("profile_email"))).alias("identifier"),
            F.col("source_account_event").alias("account"),
        ),
        account_info.select(
            F.lit("phone").alias("kind"), F.col("profile_phone").alias("identifier"),
            F.col("source_account_event").alias("account"),
        ),
    ]
    out = links[0]
    for link in links[1:]:
        out = out.unionByName(link)
    return out.where(F.col("identifier").isNotNull() & F.col("account").isNotNull()).distinct()


def identifier_sharing(links: DataFrame) -> DataFrame:
    """Identifiers linked to two or more distinct accounts."""
    return (
        links.groupBy("kind", "identifier")
        .agg(F.count("*").alias("n_accounts"))
        .where(F.col("n_accounts") >= 2)
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node, by min-label
    propagation with pointer jumping.

    ``edges`` holds undirected pairs ``(a, b)``; ``nodes`` one ``node`` per
    row. Each round a node takes the smallest label among itself and its
    neighbours, then the label of its label, which halves chains; rounds
    stop when no label changes.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _checkpointed(both.distinct())
    labels = _checkpointed(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), "label"
        )
        best = _checkpointed(
            labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        )
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = best.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        jumped = _checkpointed(jumped)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels


def identity_components(links: DataFrame, max_share: int = 100) -> DataFrame:
    """Accounts grouped into components joined by shared identifiers.

    Identifiers shared by more than ``max_share`` accounts (a gateway, a
    placeholder) are ignored. An identifier links its accounts as a star
    around its smallest account, so a group of k accounts gives k edges,
    never all k² pairs.
    """
    sizes = links.groupBy("kind", "identifier").agg(
        F.count("*").alias("n"), F.min("account").alias("hub")
    )
    kept = links.join(sizes.where(F.col("n") <= max_share), ["kind", "identifier"])
    edges = kept.where(F.col("account") != F.col("hub")).select(
        F.col("hub").alias("a"), F.col("account").alias("b")
    )
    nodes = links.select(F.col("account").alias("node")).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account"), F.col("label").alias("component_id"), "component_size"
    )


def _undirected_transfer_edges(transfer_events: DataFrame) -> DataFrame:
    t = transfer_events.where(
        F.col("source_account").isNotNull()
        & F.col("destination_account").isNotNull()
        & (F.col("source_account") != F.col("destination_account"))
    )
    a = t.select(F.col("source_account").alias("a"), F.col("destination_account").alias("b"))
    return a.unionByName(a.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def blocked_exposure_two_hop(transfer_events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Accounts within two undirected transfer hops of a seed (an account that
    sent from a blocklisted IP), with the number of adjacent seeds."""
    listed = blocklist.select(F.col("sender_ip").alias("ip")).distinct()
    seeds = (
        transfer_events.join(listed, transfer_events["ip_sender"] == listed["ip"], "left_semi")
        .where(F.col("source_account").isNotNull())
        .select(F.col("source_account").alias("account"))
        .distinct()
    )
    edges = _undirected_transfer_edges(transfer_events)
    seed_adjacent = (
        edges.join(seeds.withColumnRenamed("account", "b"), "b")
        .groupBy(F.col("a").alias("account"))
        .agg(F.count("*").alias("n_seed_neighbours"))
    )
    hop1 = seed_adjacent.select("account").join(seeds, "account", "left_anti")
    near = seeds.select("account", F.lit(0).alias("hops")).unionByName(
        hop1.select("account", F.lit(1).alias("hops"))
    )
    hop2 = (
        edges.join(hop1.withColumnRenamed("account", "b"), "b")
        .select(F.col("a").alias("account"))
        .distinct()
        .join(near, "account", "left_anti")
        .select("account", F.lit(2).alias("hops"))
    )
    return (
        near.unionByName(hop2)
        .join(seed_adjacent, "account", "left")
        .select(
            "account",
            F.col("hops").cast("int").alias("hops"),
            F.coalesce("n_seed_neighbours", F.lit(0)).cast("bigint").alias("n_seed_neighbours"),
        )
    )


def laundering_chains(
    transfer_events: DataFrame,
    window: dt.timedelta = dt.timedelta(days=1),
    min_length: int = 3,
) -> DataFrame:
    """Longest chain of onward transfers of the same amount ending at each transfer.

    Transfer b follows a when b's sender is a's receiver, the amounts are
    equal and a.time < b.time <= a.time + window. A chain of k + 1 transfers ends
    only where one of k does, so each round looks at the transfers of the last
    and keeps those that follow another of them; most leave in the first. The
    transfers b can follow are found with running maxima over (account, amount,
    time bucket) in both time directions, so no (a, b) pair is ever materialised
    and no sliding frame is re-scanned.
    """
    w_us = window.days * DAY_US + window.seconds * 1_000_000 + window.microseconds
    ends = transfer_events.where(
        F.col("source_account").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
    ).select(
        NUMBER,
        "source_account",
        "destination_account",
        F.col("transaction_amount").alias("amount"),
        F.unix_micros("transaction_timestamp").alias("us"),
        F.col("source_account").alias("first"),
    )
    found, length = [], 1
    while length < min_length or not ends.isEmpty():
        if length >= min_length:
            found.append(ends.select(NUMBER, F.struct(F.lit(length).alias("len"), "first").alias("b")))
        if len(found) == MOST_PARTS:
            found = [_checkpointed(_longest(found))]
        ends, length = _checkpointed(_followers(ends, w_us)), length + 1
    if not found:
        found = [ends.select(NUMBER, F.struct(F.lit(length).alias("len"), "first").alias("b"))]
    return _longest(found).select(
        NUMBER, F.col("b.len").cast("int").alias("chain_length"), F.col("b.first").alias("first_account")
    )


def _longest(found: list[DataFrame]) -> DataFrame:
    """The longest of the chains ``b`` that end at each transfer number."""
    return reduce(DataFrame.unionByName, found).groupBy(NUMBER).agg(F.max("b").alias("b"))


def _followers(ends: DataFrame, w_us: int) -> DataFrame:
    """Those of ``ends`` that follow another of them, with its ``first``."""
    bucket = F.floor(F.col("us") / w_us)
    key = [NUMBER, "source_account", "destination_account", "amount", "time"]
    arrivals = ends.where(F.col("destination_account").isNotNull()).select(
        F.col("destination_account").alias("acct"), "amount", "us", bucket.alias("bucket"), F.lit(ARRIVAL).alias("kind"),
        F.lit(None).cast(ends.schema[NUMBER].dataType).alias(NUMBER), F.lit(None).cast("string").alias("destination_account"),
        "first",
    )
    probes = ends.select(
        F.col("source_account").alias("acct"), "amount", "us", bucket.alias("bucket"), F.lit(SAME_BUCKET).alias("kind"),
        NUMBER, "destination_account", F.lit(None).cast("string").alias("first"),
    )
    # The window [t - w, t) of a probe at t in bucket B is the part of
    # bucket B before t (a running maximum in time order) plus the part
    # of bucket B - 1 at or after t - w (a running maximum in reverse time
    # order, read at t - w). Both are single ordered passes.
    earlier = probes.withColumns(
        {"us": F.col("us") - w_us, "bucket": F.col("bucket") - 1, "kind": F.lit(BUCKET_BEFORE)}
    )
    part = Window.partitionBy("acct", "amount", "bucket")
    # At equal times a probe comes before the arrivals, which it must not see;
    # arrivals at exactly t - w come before the probe, since they count.
    forward = part.orderBy(F.col("us"), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    backward = part.orderBy(F.col("us").desc(), F.col("kind")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        arrivals.unionByName(probes).unionByName(earlier)
        .withColumn("before", F.max("first").over(forward))
        .withColumn("after", F.max("first").over(backward))
        .withColumn("first", F.when(F.col("kind") == SAME_BUCKET, F.col("before")).when(F.col("kind") == BUCKET_BEFORE, F.col("after")))
        .where("first is not null")
        .withColumn("time", F.when(F.col("kind") == SAME_BUCKET, F.col("us")).otherwise(F.col("us") + w_us))
        .withColumnRenamed("acct", "source_account")
        .groupBy(*key).agg(F.max("first").alias("first"))
        .withColumnRenamed("time", "us")
    )


def risk_propagation_rank(
    transfer_events: DataFrame,
    blocklist: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    min_score: float = 1e-9,
) -> DataFrame:
    """Random walk with restart at blocklisted accounts (personalised PageRank).

    s = (1 - damping) r + damping (sum_u s(u) w(u, v) / out(u)) + damping d r,
    where d is the score held by accounts without outgoing edges. Iterated
    until the total change is below ``tolerance``.

    Accounts are numbered, and edges stay in place, ordered by sender, so a
    round moves only numbers: each account's score and what it passes on.
    """
    t = transfer_events.where(
        F.col("source_account").isNotNull()
        & F.col("destination_account").isNotNull()
        & (F.col("source_account") != F.col("destination_account"))
    )
    w = _checkpointed(
        t.groupBy("source_account", "destination_account").agg(F.count("*").alias("w"))
    )
    accounts = w.select(F.col("source_account").alias("account")).unionByName(
        w.select(F.col("destination_account").alias("account"))
    )
    # Kept, since numbering again may give other numbers.
    nodes = _checkpointed(accounts.distinct().withColumn("node", F.monotonically_increasing_id()))
    seeds = nodes.join(
        blocklist.where(F.col("account_number").isNotNull()).select(F.col("account_number").alias("account")).distinct(),
        "account",
        "left_semi",
    )
    n_seeds = seeds.count()
    if n_seeds == 0:
        return nodes.select("account", F.lit(0.0).alias("score")).where(F.lit(False))
    numbered = (
        w.join(nodes.select(F.col("account").alias("source_account"), F.col("node").alias("u")), "source_account")
        .join(nodes.select(F.col("account").alias("destination_account"), F.col("node").alias("v")), "destination_account")
        .select("u", "v", "w")
    )
    out_w = numbered.groupBy("u").agg(F.sum("w").alias("out"))
    tasks = max(w.sparkSession.sparkContext.defaultParallelism, w.count() // EDGES_PER_TASK)
    edges = (
        numbered.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"))
        .repartition(tasks, "u").sortWithinPartitions("u").persist(StorageLevel.MEMORY_AND_DISK)
    )
    r = F.when(F.col("seed"), F.lit(1.0 / n_seeds)).otherwise(F.lit(0.0))
    scores = _checkpointed(
        nodes.select("node")
        .join(seeds.select("node", F.lit(True).alias("seed")), "node", "left")
        .join(out_w.select(F.col("u").alias("node"), "out"), "node", "left")
        .select("node", r.alias("r"), F.col("out").isNull().alias("dangling"), r.alias("s"))
    )
    held = F.coalesce(F.sum(F.when(F.col("dangling"), F.col("s"))), F.lit(0.0))
    d = scores.agg(held).first()[0]
    last = float("inf")
    while True:
        flow = edges.join(scores.select(F.col("node").alias("u"), "s"), "u").groupBy(F.col("v").alias("node")).agg(
            F.sum(F.col("s") * F.col("p")).alias("inflow")
        )
        s = F.lit(1.0 - damping + damping * d) * F.col("r") + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        scores = _checkpointed(
            scores.join(flow, "node", "left").select("node", "r", "dangling", s.alias("s"), F.abs(s - F.col("s")).alias("moved"))
        )
        delta, d = scores.agg(F.sum("moved"), held).first()
        # Each round shrinks the change until only rounding is left of it.
        if delta < tolerance or delta >= last:
            break
        last = delta
    edges.unpersist()
    return scores.where(F.col("s") >= min_score).join(nodes, "node").select("account", F.col("s").alias("score"))
