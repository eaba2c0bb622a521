"""Train, apply and judge risk models: the chance that an account or transfer is malicious.

A model is a Spark ML pipeline that prepares its own inputs, so a stored model scores
any table or stream that has the named feature columns. Accounts are split by a hash:
those held out are never trained on, and every quality figure is taken from them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_SHARE = 5
THRESHOLD = 0.5
#: Scores are counted in this many steps to measure quality, however many rows there are.
STEPS = 1000


def held_out(account: Column) -> Column:
    """Whether an account is kept for measuring quality: one in ``HELD_OUT_SHARE``."""
    return F.pmod(F.xxhash64(account), F.lit(HELD_OUT_SHARE)) == 0


def malicious(rows: DataFrame, blocklist: DataFrame, account: str) -> DataFrame:
    """``rows`` with the label ``malicious``: the account is on the blocklist (exact text)."""
    listed = blocklist.select(F.col("account_number").alias(account)).dropna().distinct()
    return rows.join(listed.withColumn("malicious", F.lit(True)), account, "left").withColumn(
        "malicious", F.coalesce("malicious", F.lit(False))
    )


def train(examples: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a logistic regression on ``malicious`` from numeric or boolean ``features``.

    Values enter by their logarithm, since amounts and counts span many sizes, and a
    missing value has a weight of its own. Both labels weigh the same in total, so the
    score is 0.5 where both are equally likely; examples of one label only give a model
    that scores every row alike.
    """
    counts = {r["malicious"]: r["count"] for r in examples.groupBy("malicious").count().collect()}
    if not counts:
        raise ValueError("there are no examples to train on")
    weight = F.lit(1.0)
    for label, count in counts.items():
        weight = F.when(F.col("malicious") == label, sum(counts.values()) / (len(counts) * count)).otherwise(weight)
    columns = [f"coalesce(signum(double({c})) * ln(1 + abs(double({c}))), 0) AS x_{c}, double({c} IS NULL) AS no_{c}" for c in features]
    inputs = [f"{kind}_{c}" for c in features for kind in ("x", "no")]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50, family="binomial"),
    ]
    labelled = examples.select(*features, F.col("malicious").cast("double").alias("label"), weight.alias("weight"))
    return Pipeline(stages=stages).fit(labelled)


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``score``, the model's chance from 0 to 1 that a row is malicious."""
    risk = vector_to_array("probability")[1]
    return model.transform(rows).select(*rows.columns, risk.alias("score"))


def quality(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row on how well ``score`` tells ``malicious`` rows: their number and that of
    the others, the area under the ROC curve (0.5 is chance; null if one kind is
    missing), and precision and recall at ``threshold``.

    Scores are counted in ``STEPS`` steps before they are ordered.
    """
    step = F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1))
    flagged = F.col("score") >= threshold
    counts = scored.groupBy(step.alias("step")).agg(
        F.count_if("malicious").alias("bad"),
        F.count_if(~F.col("malicious")).alias("good"),
        F.count_if(F.col("malicious") & flagged).alias("caught"),
        F.count_if(flagged).alias("flagged"),
    )
    # A malicious row outranks the others below it, and half of those beside it. There
    # are at most STEPS rows here, so each may be compared with all.
    below = counts.select(F.col("step").alias("other"), F.col("good").alias("outranked"))
    outranked = F.when(F.col("other") < F.col("step"), F.col("outranked")).when(F.col("other") == F.col("step"), F.col("outranked") / 2)
    won = (
        counts.join(F.broadcast(below), F.col("other") <= F.col("step"))
        .groupBy("step", "bad", "good", "caught", "flagged")
        .agg(F.sum(outranked).alias("outranked"))
    )
    total = won.agg(
        F.sum("bad").alias("n_malicious"), F.sum("good").alias("n_other"), F.sum(F.col("bad") * F.col("outranked")).alias("won"),
        F.sum("caught").alias("caught"), F.sum("flagged").alias("flagged"),
    )
    return total.select(
        F.coalesce("n_malicious", F.lit(0)).alias("n_malicious"),
        F.coalesce("n_other", F.lit(0)).alias("n_other"),
        F.try_divide("won", F.col("n_malicious") * F.col("n_other")).alias("area_under_roc"),
        F.try_divide("caught", "flagged").alias("precision"),
        F.try_divide("caught", "n_malicious").alias("recall"),
    )
