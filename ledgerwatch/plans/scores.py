"""Jobs around trained risk models: features, training, scores and regular retraining."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.operators import drift, features, scoring
from ledgerwatch.sources import models
from ledgerwatch.sources.tables import Tables

ACCOUNT_FEATURES = [
    "sent", "mean_sent", "most_sent", "receivers", "sender_ips", "failed_share", "night_share", "received", "mean_received",
    "senders", "logins", "devices", "ip_sharers", "transfer_limit", "weekly_amount",
]
TRANSFER_FEATURES = [
    "transaction_amount", "sent_before", "sent_last_day", "receivers_before", "seconds_since_last", "amount_ratio", "new_receiver",
    "senders_before", "over_limit", "ips", "ip_sharers", "ip_sightings", "cards", "cards_added",
]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def _keep_quality(scored: DataFrame, path: str) -> float | None:
    """Write the quality on held-out rows to ``path``; return the area under the ROC curve."""
    scoring.quality(scored.where("held_out")).coalesce(1).write.mode("overwrite").parquet(path)
    return scored.sparkSession.read.parquet(path).first()["area_under_roc"]


def transfer_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known before each transfer, one row per transfer."""
    t = _tables(spark, tables_dir)
    return features.transfer_features(t.transfer_events, t.account_info)


def feature_drift_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each transfer feature moved from one month to the next; large values call
    for a new model. Counts per month and value are kept, so features are computed once."""
    rows = transfer_feature_table(spark, tables_dir)
    compared = {c: F.col(c) for c in rows.columns if c not in features.TRANSFER_KEY or c == "transaction_amount"}
    # Last digits of quotients depend on the order of summation.
    compared |= {"seconds_since_last": F.round("seconds_since_last", 6), "amount_ratio": F.round("amount_ratio", 9)}
    path = f"{out_dir or session.job_dir(spark, tables_dir, 'feature_drift')}/counts"
    drift.value_counts(rows, "transaction_timestamp", compared).write.mode("overwrite").parquet(path)
    return drift.monthly_drift(spark.read.parquet(path))


def malicious_account_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a classifier of malicious accounts on the blocklist and score every account.

    Returns ``account``, ``malicious`` (it is blocklisted), ``held_out`` (not trained on),
    ``score`` and ``predicted``. The model and its quality on held-out accounts are kept
    beside the scores. The blocklist gives the labels and no feature.
    """
    t = _tables(spark, tables_dir)
    root = out_dir or session.job_dir(spark, tables_dir, "account_model")
    known = features.account_features(t.transfer_events, t.account_info, t.ip_info)
    labelled = scoring.malicious(known, t.malicious_accounts, "account").withColumn("held_out", scoring.held_out(F.col("account")))
    labelled.write.mode("overwrite").parquet(f"{root}/examples")
    examples = spark.read.parquet(f"{root}/examples")
    model = scoring.train(examples.where("not held_out"), ACCOUNT_FEATURES)
    scored = scoring.score(examples, model).select(
        "account", "malicious", "held_out", "score", (F.col("score") >= scoring.THRESHOLD).alias("predicted")
    )
    scored.write.mode("overwrite").parquet(f"{root}/scores")
    scored = spark.read.parquet(f"{root}/scores")
    models.add_version(spark, root, model, area=_keep_quality(scored, f"{root}/quality"))
    return scored


def _transfer_examples(t: Tables) -> DataFrame:
    facts = features.account_graph(t.ip_info, t.ip_events, t.card_info, t.card_events)
    return features.transfer_features(t.transfer_events, t.account_info, facts=facts)


def _labelled(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    return scoring.malicious(rows, blocklist, "source_account").withColumn("held_out", scoring.held_out(F.col("source_account")))


def transfer_risk_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, threshold: float = scoring.THRESHOLD
) -> DataFrame:
    """Score every transfer with the stored risk model, and approve or reject it.

    Features are what was known before the transfer and the sender's place in the graph
    of identifiers. The first run trains the model, on transfers of accounts that are not
    held out, and keeps its quality on the others; later runs use the stored one.
    """
    t = _tables(spark, tables_dir)
    root = out_dir or session.job_dir(spark, tables_dir, "transfer_model")
    _transfer_examples(t).write.mode("overwrite").parquet(f"{root}/features")
    rows = spark.read.parquet(f"{root}/features")
    model = models.current_model(spark, root)
    if model is None:
        labelled = _labelled(rows, t.malicious_accounts)
        model = scoring.train(labelled.where("not held_out"), TRANSFER_FEATURES)
        models.add_version(spark, root, model, area=_keep_quality(scoring.score(labelled, model), f"{root}/quality"))
    return scoring.score(rows, model).select(*features.TRANSFER_KEY, "score", (F.col("score") < threshold).alias("approved"))


def model_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, train=scoring.train
) -> DataFrame:
    """Retrain the transfer risk model on all transfers so far, and let the new model
    replace the one in use only if it tells malicious transfers of held-out accounts better.

    Both are judged on the same rows. Returns every version with its figure, that of the
    model then in use, and whether it came into use. The first model always does.
    """
    t = _tables(spark, tables_dir)
    root = out_dir or session.job_dir(spark, tables_dir, "refreshed_model")
    columns = [c for c in TRANSFER_FEATURES if c not in ("ips", "ip_sharers", "ip_sightings", "cards", "cards_added")]
    found = features.transfer_features(t.transfer_events, t.account_info)
    _labelled(found, t.malicious_accounts).write.mode("overwrite").parquet(f"{root}/examples")
    examples = spark.read.parquet(f"{root}/examples")
    judged = examples.where("held_out")

    def area(model: PipelineModel) -> float | None:
        return scoring.quality(scoring.score(judged, model)).first()["area_under_roc"]

    current, new = models.current_model(spark, root), train(examples.where("not held_out"), columns)
    of_new, of_current = area(new), None if current is None else area(current)
    better = of_current is None or (of_new is not None and of_new > of_current)
    models.add_version(spark, root, new, better, of_new, of_current)
    return models.versions(spark, root).drop("folder")
