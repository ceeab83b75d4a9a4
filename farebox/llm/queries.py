"""The corpus operators applied to whole tables, each with the settings used in production.

Every function takes the session and the folder of the Parquet tables ``documents``,
``pages``, ``embeddings`` and ``benchmark``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import count_spaced_words, cut, read_table
from farebox.llm.html_text import extract_main_text
from farebox.llm.language import fit_languages, identify_language
from farebox.llm.lexical import rank_documents
from farebox.llm.mixing import mix_sources
from farebox.llm.overlap import benchmark_overlap, is_contaminated
from farebox.llm.quality import judge_quality
from farebox.llm.repeats import cut_repeats
from farebox.llm.secret_scan import scan_secrets
from farebox.llm.sharding import shard_rows
from farebox.llm.simhash import near_duplicates
from farebox.llm.topk import nearest
from farebox.llm.url_filter import count_words, judge_urls
from farebox.llm.vector_codes import compress_vectors, with_group_total

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that a fifth of the documents is held out from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), count_words(pages), URL_RULES).select("page_id", "judged.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents")).select("doc_id", "secrets.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of sixteen with equal row counts, and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    return shard_rows(cut(docs), ["doc_id", "key"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes, by weighted sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_spaced_words("text").alias("size"), F.xxhash64("text").alias("key"))
    return mix_sources(cut(docs), "source", "size", ["doc_id", "key"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is taken up by benchmark passages, and by which items."""
    docs, hits = benchmark_overlap(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return docs.join(hits, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), is_contaminated(F.col("n_words"), n_hit).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.kept", 256).alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with what that loses by vector and by label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = cut(coded.select("vec_id", "label", "coded.*"))
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules find in every document, and whether it is kept."""
    found = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", *(f"quality.{c}" for c in found))
