"""Prepares a training corpus: from raw documents to token ids.

``run`` applies the stages in order. Each stage reads what the one before it wrote, so a lost executor costs at
most one stage, and returns the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import byte_bpe, jobs, mixing, secret_scan, simhash, toxicity
from hazardlake.session import fresh_folder, ship_package
from hazardlake.tables import table_path

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not, by a model fitted on the labelled ones."""
    ship_package(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")), ~jobs.held_out())
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials inside texts; every document stays."""
    found = secret_scan.find_secrets(docs)
    masked = secret_scan.redact(F.col("row.text"), F.col("secrets"))
    clean = found.select("row", masked.alias("text"), (F.size("secrets") > 0).alias("changed"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights; a document that the mix takes twice is there twice."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit numbers."""
    ship_package(spark)
    ids = byte_bpe.encode(F.col("text"), byte_bpe.load_vocabulary())
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over ``documents``; each stage's result is a Parquet table in the shared work folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), fresh_folder(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
