"""From raw documents to token ids, in five stages.

Each stage is ``(name, function)`` in ``STAGES``; a function takes ``(spark, docs, tables_folder)`` and returns
a DataFrame, which is written as Parquet and read again as the next stage's ``docs``. All but the last keep the
columns of ``documents``:

* low-quality documents go,
* lines that a source repeats on many of its documents go (the documents stay),
* of each group of near duplicates one document stays,
* documents that hold benchmark items go,
* texts become token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from contrail.session import checkpoint_root
from contrail.sources.tables import table_path


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage works with, and all others but the text in one, so that none is mistaken for the stage's own."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("all"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    scored = quality.score_quality(_packed(docs, "text"), quality.fit(docs)).where("accepted")
    return scored.select(*[F.col("text") if c == "text" else F.col("all")[c].alias(c) for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are frequent in their source."""
    cleaned = line_dedup.drop_boilerplate_lines(_packed(docs, "doc_id", "text", "source"))
    size = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("all.n_chars"))
    own = {"text": F.col("text"), "n_chars": size.alias("n_chars")}
    return cleaned.select(*[own.get(c, F.col("all")[c].alias(c)) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the size of the text they decode to."""
    return bpe.encode_texts(docs, decode=True).select("doc_id", "n_tokens", "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark_items),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; results between stages go to the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, sf_dir)
