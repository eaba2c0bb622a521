"""Bounded labelled samples that classifiers are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hashes of ids are compared with a share of this range.
RANGE = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_bytes: int) -> pd.DataFrame:
    """Up to ``per_label`` texts of each label, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and ``label``. Only texts that are not null and no longer
    than ``max_bytes`` are drawn, so the sample holds at most ``per_label * max_bytes``
    bytes a label. An id counts once: with its least label and, of several texts, the
    first. ``importance`` is how many such ids each text stands for.
    """
    usable = docs.where((F.octet_length("text") <= max_bytes) & F.col("doc_id").isNotNull())
    known = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.min("label").alias("label"))
        .join(usable.select("doc_id"), "doc_id", "left_semi")
        .withColumn("hash", F.pmod(F.xxhash64("doc_id"), F.lit(RANGE)))
    )
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return pd.DataFrame({"doc_id": [], "text": [], "label": [], "importance": []})
    # Small hashes come first. About twice as many as needed are ranked, however many there are.
    bounds = [F.lit(x) for label, n in totals.items() for x in (label, int(RANGE * min(1.0, (2 * per_label + 100) / n)))]
    by_hash = Window.partitionBy("label").orderBy("hash", "doc_id")
    few = known.where(F.col("hash") <= F.create_map(*bounds)[F.col("label")])
    drawn = few.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_label)
    texts = (
        usable.select("doc_id", "text")
        .join(F.broadcast(drawn.select("doc_id", "label")), "doc_id")
        .groupBy("doc_id", "label").agg(F.min("text").cast("binary").alias("text"))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held = texts["label"].value_counts()
    return texts.assign(importance=[totals[x] / held[x] for x in texts["label"]])
