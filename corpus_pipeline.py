"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the folder of the
tables, and returns a DataFrame. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import count_spaced_words, free_name, read_table
from farebox.llm.language import UNKNOWN, fit_languages, has_letters, identify_language
from farebox.llm.mixing import mix_sources
from farebox.llm.overlap import drop_contaminated
from farebox.llm.sharding import shard_rows
from farebox.llm.simhash import drop_near_duplicates
from farebox.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without any letters go, and only those if no document says its language."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(has_letters("text"))
    into = free_name(docs, "_language")
    return identify_language(docs, model, into=into).where(F.col(into)["lang"] != UNKNOWN).drop(into)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; texts without words are copies of each other."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of; null and empty texts stay."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Documents without a source are a source of their own."""
    names = {c.lower(): f"_c{i}" for i, c in enumerate(docs.columns)}  # the mix adds columns that documents may have too
    plain = docs.toDF(*names.values())
    sized = plain.withColumn("_size", count_spaced_words(names["text"]))
    mixed = mix_sources(sized, names["source"], "_size", [names["doc_id"], names["text"]])
    copied = mixed.withColumn("_size", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return copied.select(*(F.col(name).alias(c) for name, c in zip(names.values(), docs.columns, strict=True)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their place in it, ``slot``, in random order; columns of that name are replaced."""
    return shard_rows(docs, ["doc_id", "text"])


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_by_source),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over table ``documents``; each stage's result is written as Parquet and read by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
