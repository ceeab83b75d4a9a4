"""Allow or block pages by their address.

Rules decide first: a rule fits its host and all subdomains if the path starts with the
rule's, and the longest wins. Addresses that no rule fits are judged by naive Bayes over
words, learned from the addresses that rules decide. Names that run words together are
split by the most probable sequence of words, whose frequencies come from the pages' text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name, text_key

ALLOW, BLOCK = "allow", "block"


def lower_ascii(c: Column) -> Column:
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null if none does.

    ``rules`` holds (address, verdict) pairs; an address is a host and the start of a path, like ``example.com/news/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for address, says in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = address.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, address).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def words_in(text: Column) -> Column:
    """The lower-cased runs of letters in a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def count_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """How often each word stands in the pages' text: ``word``, ``n``."""
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"<[^>]*>", " ")
    return pages.select(F.explode(words_in(text)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, pieces: list[tuple[int, int, float]], log_total: float) -> list[str]:
    """The most probable words that make up ``name``.

    ``pieces`` are the known words in it as (start, length, log of the count). An unknown
    run costs as one word that is ten times rarer with every letter.
    """
    ending = defaultdict(list)
    for start, size, log_n in pieces:
        ending[start + size].append((start, log_n - log_total))
    best, unknown = [(0.0, 0)], (-math.inf, 0)  # the best way up to here, and the best that ends in an unknown run
    for end in range(1, len(name) + 1):
        unknown = max((unknown[0] - math.log(10), unknown[1]), (best[-1][0] - log_total - 1, end - 1))
        best.append(max([unknown, *((best[start][0] + cost, start) for start, cost in ending[end])]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct ``name``s with the array ``words`` that each is made of.

    Every piece of a name that is as long as some counted word is looked up among all
    words by a join, so the vocabulary can have any size and no task needs it whole.
    """
    names = names.where("name != ''").distinct().withColumn("key", text_key("name"))
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    sizes = sorted(r["size"] for r in words.select(F.length("word").alias("size")).where(F.col("size") <= longest).distinct().collect())
    log_total = math.log(max(1, words.agg(F.sum("n")).first()[0] or 0))
    fitting = F.filter(F.lit(sizes).cast("array<int>"), lambda n: F.col("at") + n <= F.length("name") + 1)
    pieces = (
        names.select("key", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")).select("key", "name", "at", F.explode(fitting).alias("size"))
        .select("key", "at", "size", F.expr("substring(name, at, size)").alias("word"))
    )
    known = pieces.join(words, "word").groupBy("key").agg(F.collect_list(F.struct(F.col("at") - 1, "size", F.log("n"))).alias("pieces"))
    found = names.join(known, "key", "left").select("name", F.coalesce("pieces", F.array().cast(known.schema["pieces"].dataType)).alias("pieces"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, pieces: pd.Series) -> pd.Series:
        return pd.Series([best_split(n, [tuple(p.values()) for p in found], log_total) for n, found in zip(names, pieces, strict=True)])

    return found.select("name", split("name", "pieces").alias("words"))


def judge_urls(pages: DataFrame, words: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``words`` (``word``, ``n``) is what names are split by. Addresses that rules decide teach the
    model; where they teach nothing, all others are allowed. Null addresses have an empty host and
    path and are judged by what is usual.
    """
    host, path = host_and_path(F.col(url))
    made = free_name(pages, "_judged")
    rule, verdict = matching_rule(host, path, rules)
    rows = pages.withColumn(made, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict")))

    # one row for each host, set of path words and verdict: copies and busy hosts shrink before any join
    seen = cut(
        rows.select(f"{made}.*").select("host", words_in(F.col("path")).alias("said"), "verdict")
        .groupBy("host", "said", "verdict").agg(F.count("*").alias("n"))
    )
    parts = seen.select("host").distinct().select("host", F.explode(F.split("host", r"[^\p{L}]+")).alias("name"))
    spelled = split_names(parts.select("name"), cut(words))
    host_words = cut(parts.join(spelled, "name").select("host", F.explode("words").alias("word")))

    taught = seen.where("verdict IS NOT NULL")
    by_host = taught.groupBy("host", "verdict").agg(F.sum("n").alias("n")).join(host_words, "host").select("word", "verdict", "n")
    by_path = taught.select(F.explode("said").alias("word"), "verdict", "n")
    blocked, allowed = (F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)) for v in (BLOCK, ALLOW))
    counts = cut(by_host.unionAll(by_path).groupBy("word").agg(blocked.alias("b"), allowed.alias("a")))
    total = counts.agg(F.sum("b"), F.sum("a"), F.count("*")).first()
    pages_of = {r["verdict"]: r["n"] for r in taught.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}
    prior = math.log((pages_of.get(BLOCK, 0) + 1) / (pages_of.get(ALLOW, 0) + 1)) if pages_of else -1.0
    ratio = F.log((F.col("b") + 1) / float((total[0] or 0) + total[2] + 1)) - F.log((F.col("a") + 1) / float((total[1] or 0) + total[2] + 1))
    weights = counts.select("word", ratio.alias("w"))

    open_ = seen.where("verdict IS NULL").select("host", "said").distinct()
    of_host = open_.select("host").distinct().join(host_words, "host").join(weights, "word").groupBy("host").agg(F.sum("w").alias("hw"))
    of_path = (
        open_.select("said").distinct().select("said", F.explode("said").alias("word")).join(weights, "word")
        .groupBy("said").agg(F.sum("w").alias("pw"))
    )
    score = F.coalesce("hw", F.lit(0.0)) + F.coalesce("pw", F.lit(0.0)) + prior
    blocked_pairs = open_.join(of_host, "host", "left").join(of_path, "said", "left").where(score > 0).select("host", "said", F.lit(BLOCK).alias("found"))

    keys = {c: free_name(pages, f"_{c}") for c in ("host", "said", "found")}
    out = rows.withColumn(keys["host"], F.when(F.col(made)["verdict"].isNull(), F.col(made)["host"])).withColumn(keys["said"], words_in(F.col(made)["path"]))
    out = out.join(blocked_pairs.select(*(F.col(c).alias(k) for c, k in keys.items())), [keys["host"], keys["said"]], "left")
    verdict = F.coalesce(F.col(made)["verdict"], F.col(keys["found"]), F.lit(ALLOW))
    return out.select(*pages.columns, F.col(made).withField("verdict", verdict).alias("judged"))
