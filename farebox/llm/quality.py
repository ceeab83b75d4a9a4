"""Quality rules for texts, applied as a cascade: a text that one rule rejects is not shown to the next.

Rules differ in what they cost and in how much they reject. Both are measured on a sample, and the
rules then stand in falling order of texts rejected per second. The order only saves time: which texts are
kept does not depend on it. All of it is built from DataFrame functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Texts on which cost and rejections are measured.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: ``rejects`` is true for such texts; null counts as false."""

    name: str
    rejects: Column


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever and however often it stands in there."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that occurs more than once. Runs are compared by 64-bit hashes."""
    run = lambda w: lambda word, i: F.struct(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))
    runs = bound(words, lambda w: F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), run(w))))
    same = lambda r, run, i: run["hash"] == F.get(r, i)["hash"]
    again = bound(runs, lambda r: F.filter(r, lambda run, i: same(r, run, i - 1) | same(r, run, i + 1))["at"])
    return bound(again, lambda at: F.size(F.array_distinct(F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))


def figures(text: Column) -> Column:
    """A struct of what most rules look at.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines`` that hold a word, and ``n_dup_lines`` of
    them that equal an earlier one; ``n_repeat_words``, the words in any run of three that stands in the text more than once.
    Null has none of them.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": without(SPACES),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
    }
    return F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))


def base_rules(found: Column) -> list[Rule]:
    """Too few words, or over half of them in repeated runs."""
    return [
        Rule("few words", found["n_words"] < 50),
        Rule("repeated runs", 100 * found["n_repeat_words"] > 50 * found["n_words"]),
    ]


def prose_rules(found: Column, text: Column) -> list[Rule]:
    """What running prose in alphabetic languages does not look like."""
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / found["n_words"]
    return [
        Rule("word length", ~(found["word_chars"] / found["n_words"]).between(2.5, 15)),
        Rule("symbols", found["n_symbols"] > 0.1 * found["n_words"]),
        Rule("repeated lines", found["n_dup_lines"] > 0.5 * found["n_lines"]),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * F.regexp_count(text, F.lit(r"\p{L}"))),
        Rule("exclamations", share("[!?]") > 0.3),
        Rule("no letters", share(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])") > 0.2),
        Rule("cut lines", F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)$")) > 0.3 * found["n_lines"]),
    ]


def by_rejection_per_cost(cost: Sequence[float], outcomes: Sequence[tuple[Sequence[bool], int]]) -> list[int]:
    """The order of rules in which each rejects the most of what is left per second.

    ``outcomes`` holds, for every combination of rules that reject a text, how many texts it applies to.
    """
    order, left = [], list(range(len(cost)))
    while left:
        gain = {i: sum(n for rejected, n in outcomes if rejected[i]) / max(cost[i], 1e-9) for i in left}
        best = max(left, key=gain.__getitem__)
        order.append(best)
        left.remove(best)
        outcomes = [(rejected, n) for rejected, n in outcomes if not rejected[best]]
    return order


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` in the order of texts rejected per second on ``sample``, each after those before it."""
    hit = [F.coalesce(rule.rejects, F.lit(False)) for rule in rules]
    outcomes = [(row[0], row[1]) for row in sample.groupBy(F.array(*hit)).count().collect()]  # one row per text at most
    cost = []
    for rejects in hit:
        count = sample.agg(F.count_if(rejects))
        count.collect()  # compiles it
        start = time.perf_counter()
        count.collect()
        cost.append(time.perf_counter() - start)
    return [rules[i] for i in by_rejection_per_cost(cost, outcomes)]


def passes(rules: Sequence[Rule]) -> Column:
    """Whether no rule rejects a row; rules behind the first that does are not evaluated."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects, False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame, text: str = "text", into: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a struct ``into``: the fields of :func:`figures`, ``base_failed`` and ``kept``.

    ``base_failed`` texts break a rule of :func:`base_rules`; ``kept`` texts break none of them and none of
    :func:`prose_rules`. Null and empty texts have too few words. Repeated rows are judged alike, every row
    returns once, and an ``into`` that ``docs`` has already is replaced. ``sample_rows`` bounds the rows on which the
    rules are measured.
    """
    found = free_name(docs, "_found")
    counted = docs.withColumn(found, figures(F.col(text)))
    base, rules = base_rules(F.col(found)), prose_rules(F.col(found), F.col(text))
    share = min(1.0, 1.2 * sample_rows / max(1, docs.count()))
    sample = cut(docs.select(text).sample(share, seed=42).limit(sample_rows))
    sample = cut(sample.withColumn(found, figures(F.col(text))))
    cascade = order_rules(sample.where(passes(base)), rules)
    failed = ~passes(base)
    return counted.withColumn(
        found, F.struct(f"{found}.*", failed.alias("base_failed"), F.when(failed, False).otherwise(passes(cascade)).alias("kept"))
    ).drop(into).withColumnRenamed(found, into)
