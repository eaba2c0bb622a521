"""Corpus jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark``
and ``embeddings`` of one folder, each run with its production settings."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    passages,
    personal_data,
    sharding,
    toxicity,
    url_rules,
    vectors,
)
from ledgerwatch.session import bound_batches

SHARD_BYTES = 64 << 20
URL_RULES = (
    url_rules.UrlRule("block", "net", "/"),
    url_rules.UrlRule("allow", "example.net", "/en/"),
    url_rules.UrlRule("block", "example.com", "/de/"),
    url_rules.UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to, from 0; -1 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


@F.pandas_udf(T.StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest())


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    known = docs.select("doc_id", F.col("lang").alias("label")).where(fold(F.col("doc_id"), 5) != 0)
    found = language.identify_languages(docs, language.train_languages(docs, known))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.match_urls(table(spark, tables_dir, "pages"), URL_RULES)


def training_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from three quarters of the labelled documents."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    known = labels.where(fold(F.col("doc_id"), 4) != 2)
    return toxicity.train_toxicity(table(spark, tables_dir, "documents"), known)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    model = training_toxicity(spark, tables_dir)
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"), model)
    held_out = (fold(F.col("doc_id"), 4) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "offending")


def plan_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MB of text."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"), SHARD_BYTES)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    benchmark = decontamination.read_benchmark(table(spark, tables_dir, "benchmark"))
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: number of tokens and digests of both.

    ``vocabulary`` is the path of the vocabulary file, ``word_bpe_49k.json`` in
    the folder ``TOKENIZER_DIR`` names unless given.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = bpe.read_tokenizer(path)
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once: how many
    words it had and lost, and a digest of those it kept."""
    cut = passages.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 percent alike."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), words_each=4, percent=85)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    given = table(spark, tables_dir, "embeddings")
    return vectors.nearest_vectors(given, given.where("vec_id % 50 = 0"))


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind the strict rules find, a
    digest of where, and all spans with those the classifier adds."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    sure = F.filter("spans", lambda s: s["sure"])
    numbers = [
        F.size(F.filter("spans", lambda s: s["sure"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *numbers, F.sha2(personal_data.span_list(sure), 256).alias("base_sha256"), personal_data.span_list(F.col("spans")).alias("spans")
    )
