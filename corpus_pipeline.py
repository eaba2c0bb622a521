"""Turn raw documents into token ids for training.

Five stages, each written as Parquet and read again by the next:

1. toxic documents go;
2. of near duplicates, the document with the smallest id stays;
3. passages that occur more than once are cut out;
4. so are passages of the benchmark;
5. texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, decontamination, near_duplicates, passages, queries, toxicity
from ledgerwatch.llm.stored import columns_of, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject.
    Null and empty texts stay."""
    return toxicity.drop_toxic(docs, queries.training_toxicity(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 percent alike.
    Documents without words stay."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that several places share."""
    return _recounted(passages.remove_repeats(docs).select(*columns_of(docs)))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of ten words or more that ``benchmark`` holds."""
    benchmark = decontamination.read_benchmark(queries.table(spark, sf_dir, "benchmark"))
    return _recounted(decontamination.remove_contamination(docs, benchmark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id``, ``ids`` and ``n_tokens``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs, bpe.read_tokenizer(path)).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
