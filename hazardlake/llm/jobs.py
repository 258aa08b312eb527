"""The corpus operators as jobs over a folder of tables: each reads whole tables and returns a row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import (byte_bpe, mixing, quality_model, quality_rules, ranked_search, secret_scan, simhash, token_counts,
                            toxicity, vantage_search)
from hazardlake.session import ship_package
from hazardlake.tables import table_path

HELD_OUT_PARTS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus; tasks over it can import this package."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0, F.lit(False))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every text and the text decoded from them, as digests."""
    vocabulary = byte_bpe.load_vocabulary()
    encoded = documents(spark, data_dir).select("doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return (encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), vocabulary))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id that links of two bits reach from it."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1 in turn."""
    plan = mixing.mix_plan(documents(spark, data_dir))
    return (plan.withColumn("taken", F.col("size") * F.size("times"))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", "taken"))


def count_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of greedy longest-match word pieces in every text."""
    pieces = token_counts.load_pieces()
    return documents(spark, data_dir).select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is toxic, by a model that has not seen the held-out documents' labels."""
    docs = documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")), ~held_out())
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text: counts by kind, and the spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long")
    return secret_scan.find_secrets(documents(spark, data_dir)).select(
        "row.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is of good quality, by a model that has not seen the held-out documents' labels."""
    docs = documents(spark, data_dir)
    trees = quality_model.fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")), ~held_out())
    return (docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every text, and whether the threshold table keeps it."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_rules.apply_rules(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")



def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    ship_package(spark)
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return vantage_search.nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that say most about each benchmark item."""
    return ranked_search.rank_documents(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
