"""The verdict log, one decision per transfer, and monitoring summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import rules
from ledgerwatch.operators.transfers import NUMBER

VERDICT_KEY = [NUMBER, "rule_id", "subject"]


def merge_card_verdicts(r7: DataFrame) -> DataFrame:
    """R7 rows without the expiry: one row per (number, card), rejected if any is."""
    out = r7.groupBy(NUMBER, "subject").agg(F.bool_and("approved").alias("approved"))
    return out.select(
        NUMBER,
        F.lit("R7").alias("rule_id"),
        "subject",
        "approved",
        rules.status("R7", F.col("approved")).alias("approval_status"),
    )


CARD_RULE = "R7"


def _hits(transfer_events: DataFrame, blocklist: DataFrame, rule_id: str) -> DataFrame:
    build = {
        "R1": lambda: rules.ip_hits(transfer_events, blocklist, "ip_sender"),
        "R2": lambda: rules.dormant_hits(transfer_events),
        "R3": lambda: rules.spike_hits(transfer_events),
        "R4": lambda: rules.rapid_hits(transfer_events),
        "R5": lambda: rules.ip_hits(transfer_events, blocklist, "ip_receiver"),
        "R6": lambda: rules.onward_matches(transfer_events),
    }
    return build[rule_id]()


def rule_flags(transfer_events: DataFrame, blocklist: DataFrame, rule_ids: list[str]) -> DataFrame:
    """One row per transfer number with a ``rejected`` flag per rule.

    The hits of every rule and one all-clear row per transfer row are
    combined in a single aggregation by number, so judging several rules
    shuffles the transfer numbers once, not once per rule.
    """
    clear = transfer_events.select(NUMBER, *[F.lit(False).alias(r) for r in rule_ids])
    flags = clear
    for r in rule_ids:
        hit = _hits(transfer_events, blocklist, r)
        flags = flags.unionByName(hit.select(NUMBER, *[F.lit(q == r).alias(q) for q in rule_ids]))
    if not rule_ids:
        return flags.distinct()
    return flags.groupBy(NUMBER).agg(*[F.bool_or(r).alias(r) for r in rule_ids])


def flag_verdicts(flags: DataFrame, rule_ids: list[str]) -> DataFrame:
    """Verdict rows (number, rule, '', approved, status) from per-number flags."""
    rows = flags.unpivot(NUMBER, rule_ids, "rule_id", "rejected")
    approved = ~F.col("rejected")
    status = F.when(approved, F.lit(rules.APPROVED))
    for r in rule_ids:
        status = status.when(F.col("rule_id") == r, F.lit(f"Not Approved - {rules.REJECT_REASONS[r]}"))
    return rows.select(NUMBER, "rule_id", F.lit("").alias("subject"), approved.alias("approved"),
                       status.alias("approval_status"))


def _split(rule_ids) -> tuple[list[str], bool]:
    ids = sorted(set(rule_ids))
    return [r for r in ids if r != CARD_RULE], CARD_RULE in ids


def rule_verdicts(
    transfer_events: DataFrame,
    blocklist: DataFrame,
    cards: DataFrame,
    rule_ids: list[str] | tuple[str, ...] = tuple(rules.DEFAULT_RULES),
) -> DataFrame:
    """The union of the chosen rules' verdicts; every rule sees every transfer."""
    plain, with_cards = _split(rule_ids)
    parts = []
    if plain:
        parts.append(flag_verdicts(rule_flags(transfer_events, blocklist, plain), plain))
    if with_cards:
        parts.append(merge_card_verdicts(rules.rule_expired_card(transfer_events, cards)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*out.columns))
    return out


def decisions_for_rules(
    transfer_events: DataFrame,
    blocklist: DataFrame,
    cards: DataFrame,
    rule_ids: list[str] | tuple[str, ...] = tuple(rules.DEFAULT_RULES),
) -> DataFrame:
    """``transfer_decisions`` of the chosen rules' verdicts, computed from the
    per-number flags and a per-number summary of the card verdicts, which
    are both partitioned by number, so no verdict rows are shuffled again."""
    plain, with_cards = _split(rule_ids)
    flags = rule_flags(transfer_events, blocklist, plain)
    if with_cards:
        card = merge_card_verdicts(rules.rule_expired_card(transfer_events, cards)).groupBy(NUMBER).agg(
            F.count_if(~F.col("approved")).alias("card_rejections"),
            F.max_by("approval_status", "subject").alias("card_last"),
        )
        flags = flags.join(card, NUMBER, "left")
    else:
        flags = flags.select("*", F.lit(None).cast("bigint").alias("card_rejections"),
                             F.lit(None).cast("string").alias("card_last"))
    n_card = F.coalesce("card_rejections", F.lit(0))
    n_rej = n_card
    for r in plain:
        n_rej = n_rej + F.col(r).cast("bigint")
    last_plain = (
        F.when(F.col(plain[-1]), F.lit(f"Not Approved - {rules.REJECT_REASONS[plain[-1]]}")).otherwise(
            F.lit(rules.APPROVED)
        )
        if plain
        else F.lit(None).cast("string")
    )
    rejected_rules = F.array(*[F.when(F.col(r), F.lit(r)) for r in plain],
                             F.when(n_card > 0, F.lit(CARD_RULE)))
    return flags.select(
        NUMBER,
        (n_rej == 0).alias("approved"),
        n_rej.cast("bigint").alias("n_rejections"),
        F.coalesce("card_last", last_plain).alias("last_status"),
        F.array_sort(F.filter(rejected_rules, lambda x: x.isNotNull())).alias("rejected_rules"),
    )


def transfer_decisions(verdicts: DataFrame) -> DataFrame:
    """One decision per transfer: approved only when every verdict approves.

    ``last_status`` is the status of the verdict with the greatest
    (rule_id, subject), as a log where the last write wins would show.
    """
    rejected = ~F.col("approved")
    return verdicts.groupBy(NUMBER).agg(
        F.bool_and("approved").alias("approved"),
        F.count_if(rejected).alias("n_rejections"),
        F.max_by("approval_status", F.struct("rule_id", "subject")).alias("last_status"),
        F.array_sort(F.collect_set(F.when(rejected, F.col("rule_id")))).alias("rejected_rules"),
    )


def transfer_days(transfer_events: DataFrame) -> DataFrame:
    """Each number's UTC day: the date of its earliest non-null time."""
    return transfer_events.groupBy(NUMBER).agg(
        F.to_date(F.min("transaction_timestamp")).alias("day")
    )


def rule_rejection_summary(verdicts: DataFrame, days: DataFrame) -> DataFrame:
    """Per day and rule: transfers checked and transfers rejected."""
    per_number = verdicts.groupBy(NUMBER, "rule_id").agg(
        F.bool_or(~F.col("approved")).alias("rejected")
    )
    return (
        per_number.join(days, NUMBER, "left")
        .groupBy("day", "rule_id")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_if("rejected").alias("n_rejected"),
        )
    )


def account_risk_summary(
    transfer_events: DataFrame, decisions: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Per sending account: volume, rejections, distinct IPs and blocklist contact."""
    t = transfer_events.where(F.col("source_account").isNotNull())
    listed = blocklist.select(F.col("sender_ip").alias("listed_ip"), F.lit(True).alias("hit")).distinct()
    per_number = (
        t.groupBy("source_account", NUMBER)
        .agg(
            F.max("transaction_amount").alias("amount"),
            F.min("transaction_timestamp").alias("first_ts"),
            F.max("transaction_timestamp").alias("last_ts"),
        )
        .join(decisions.select(NUMBER, "approved"), NUMBER, "left")
    )
    volume = per_number.groupBy("source_account").agg(
        F.count("*").alias("n_transfers"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_if(F.col("approved") == F.lit(False)).alias("n_rejected"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )
    ips = (
        t.where(F.col("ip_sender").isNotNull())
        .select("source_account", "ip_sender")
        .distinct()
        .join(listed, F.col("ip_sender") == F.col("listed_ip"), "left")
        .groupBy("source_account")
        .agg(F.count("*").alias("n_ips"), F.bool_or(F.coalesce("hit", F.lit(False))).alias("blocked_ip"))
    )
    return volume.join(ips, "source_account", "left").select(
        "source_account",
        "n_transfers",
        "total_amount",
        "n_rejected",
        F.coalesce("n_ips", F.lit(0)).cast("bigint").alias("n_ips"),
        F.coalesce("blocked_ip", F.lit(False)).alias("blocked_ip"),
        "first_seen",
        "last_seen",
    )


def detection_rate_report(
    transfer_events: DataFrame, decisions: DataFrame, blocklist: DataFrame, default_rules: list[str], goal: float = 0.9
) -> DataFrame:
    """How many blocklisted and how many other senders each rule flags: one row per rule,
    and one for ``ALL``, the ``default_rules`` together.

    ``decisions`` hold the ``rejected_rules`` of all rules for each transfer number. An
    account is flagged when any transfer it sent is rejected.
    """
    rejected = F.coalesce("rejected_rules", F.array().cast("array<string>"))
    flags = {r: F.array_contains(rejected, r) for r in rules.ALL_RULES}
    flags["ALL"] = F.arrays_overlap(rejected, F.array(*map(F.lit, default_rules)))
    listed = blocklist.select(F.col("account_number").alias("source_account"), F.lit(True).alias("listed")).distinct()
    accounts = (
        transfer_events.select("source_account", NUMBER).where("source_account is not null").distinct()
        .join(decisions.select(NUMBER, "rejected_rules"), NUMBER, "left")
        .groupBy("source_account").agg(*[F.bool_or(flag).alias(r) for r, flag in flags.items()])
        .join(listed, "source_account", "left")
        .withColumn("listed", F.coalesce("listed", F.lit(False)))
    )
    per_rule = [
        F.struct(F.lit(r).alias("rule_id"), F.count_if(F.col("listed") & F.col(r)).alias("n_caught"),
                 F.count_if(~F.col("listed") & F.col(r)).alias("n_false_alarms"))
        for r in flags
    ]
    totals = accounts.agg(
        F.count_if("listed").alias("n_malicious"), F.count_if(~F.col("listed")).alias("n_other"), F.array(*per_rule).alias("rules")
    )
    rate = F.try_divide("n_caught", "n_malicious")
    return totals.select("n_malicious", "n_other", F.inline("rules")).select(
        "rule_id", "n_malicious", "n_caught", rate.alias("detection_rate"), "n_other", "n_false_alarms",
        F.try_divide("n_false_alarms", "n_other").alias("false_alarm_rate"), (rate >= goal).alias("meets_goal"),
    )


def review_sample(
    decisions: DataFrame,
    seed: int = 7,
    approved_fraction: float = 0.01,
    rejected_fraction: float = 0.10,
) -> DataFrame:
    """A repeatable stratified sample of decisions for manual review.

    Each row is kept on its own, by a hash of the seed and the transfer
    number, so the sample does not depend on partitioning or row order.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(NUMBER)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    frac = F.when(F.col("approved"), F.lit(approved_fraction)).otherwise(F.lit(rejected_fraction))
    return decisions.where(u < frac)


# Equivalent SQL of transfer_decisions over a verdict log named ``verdicts``.
DECISIONS_FROM_VERDICTS_SQL = """
SELECT number_of_transfer,
       bool_and(approved) AS approved,
       count(*) FILTER (WHERE NOT approved) AS n_rejections,
       arg_max(approval_status, rule_id || chr(1) || subject) AS last_status,
       coalesce(list_sort(list_distinct(list(rule_id) FILTER (WHERE NOT approved))), []) AS rejected_rules
FROM verdicts GROUP BY number_of_transfer
"""

TRANSFER_DECISIONS_SQL = f"WITH verdicts AS ({rules.RISK_VERDICTS_SQL})\n{DECISIONS_FROM_VERDICTS_SQL}"

RULE_REJECTION_SUMMARY_SQL = f"""
WITH verdicts AS ({rules.ALL_RULE_VERDICTS_SQL}),
d AS (SELECT number_of_transfer, CAST(timezone('UTC', min(transaction_timestamp)) AS DATE) AS day
      FROM transfer_events GROUP BY number_of_transfer),
n AS (SELECT number_of_transfer, rule_id, bool_or(NOT approved) AS rej FROM verdicts GROUP BY ALL)
SELECT d.day, n.rule_id, count(*) AS n_transfers, count(*) FILTER (WHERE rej) AS n_rejected
FROM n LEFT JOIN d USING (number_of_transfer) GROUP BY d.day, n.rule_id
"""

DETECTION_RATE_SQL = f"""
WITH rejections AS (
  SELECT number_of_transfer, rule_id FROM ({rules.ALL_RULE_VERDICTS_SQL}) WHERE NOT approved
  UNION SELECT number_of_transfer, 'ALL' FROM ({TRANSFER_DECISIONS_SQL}) WHERE NOT approved),
accounts AS (SELECT DISTINCT source_account AS account, source_account IN
                    (SELECT account_number FROM malicious_accounts WHERE account_number IS NOT NULL) AS listed
             FROM transfer_events WHERE source_account IS NOT NULL),
flagged AS (SELECT DISTINCT rule_id, source_account AS account FROM transfer_events JOIN rejections USING (number_of_transfer)),
counts AS (SELECT r.rule_id, count(*) FILTER (WHERE listed) AS n_malicious,
                  count(*) FILTER (WHERE listed AND f.account IS NOT NULL) AS n_caught,
                  count(*) FILTER (WHERE NOT listed) AS n_other,
                  count(*) FILTER (WHERE NOT listed AND f.account IS NOT NULL) AS n_false_alarms
           FROM (SELECT unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R6', 'R7', 'ALL']) AS rule_id) r CROSS JOIN accounts a
           LEFT JOIN flagged f ON f.rule_id = r.rule_id AND f.account = a.account GROUP BY r.rule_id)
SELECT *, n_caught / nullif(n_malicious, 0) AS detection_rate, n_false_alarms / nullif(n_other, 0) AS false_alarm_rate,
       n_caught / nullif(n_malicious, 0) >= 0.9 AS meets_goal
FROM counts
"""

ACCOUNT_RISK_SUMMARY_SQL = f"""
WITH d AS ({TRANSFER_DECISIONS_SQL}),
t AS (SELECT * FROM transfer_events WHERE source_account IS NOT NULL),
pn AS (SELECT source_account, number_of_transfer, max(transaction_amount) AS amount,
              min(transaction_timestamp) AS f, max(transaction_timestamp) AS l
       FROM t GROUP BY source_account, number_of_transfer),
vol AS (SELECT pn.source_account, count(*) AS n_transfers,
               CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
               count(*) FILTER (WHERE d.approved = false) AS n_rejected,
               min(f) AS first_seen, max(l) AS last_seen
        FROM pn LEFT JOIN d USING (number_of_transfer) GROUP BY pn.source_account),
ips AS (SELECT source_account, count(DISTINCT ip_sender) AS n_ips,
               bool_or(ip_sender IN (SELECT sender_ip FROM malicious_accounts)) AS blocked_ip
        FROM t WHERE ip_sender IS NOT NULL GROUP BY source_account)
SELECT vol.source_account, n_transfers, total_amount, n_rejected,
       coalesce(n_ips, 0) AS n_ips, coalesce(blocked_ip, false) AS blocked_ip, first_seen, last_seen
FROM vol LEFT JOIN ips USING (source_account)
"""
