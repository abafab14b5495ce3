"""Jobs ``(spark, tables_folder) -> DataFrame`` over documents, pages and embeddings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    bpe,
    clusters,
    decontaminate,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    neighbours,
    quality,
    substring_dedup,
    suffix_dedup,
)
from contrail.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return bpe.encode_texts(_table(spark, root, "documents"), decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has, as a digest of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every 50th one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page without the lines that its host repeats on many pages."""
    pages = _table(spark, root, "pages").select(
        "page_id", F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate_lines(pages, site_col="host", id_col="page_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit(docs)).drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, also with other numbers, names or units."""
    return decontaminate.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return suffix_dedup.repeated_passages(_table(spark, root, "documents"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, its squared distance to the centroid, and how tight its cluster and the whole are."""
    found = clusters.cluster_vectors(_table(spark, root, "embeddings"))
    spread = {r.cluster: int(r.total) for r in found.members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    per_cluster = spark.createDataFrame(
        [(k, spread[k], sum(spread.values()), digest(found.centroids[k])) for k in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
