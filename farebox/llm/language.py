"""Language identification in two steps: the family first, then the language within it.

Texts become profiles of letter triples. Linear support vector machines, one for each pair
of families and one for each pair of languages within a family, vote on the profile, so
closely related languages are told apart by a model that knows only them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import free_name

# Families by language code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# Profiles count letter triples in so many cells.
CELLS = 4096
# Labelled texts that the models are fitted on, over all languages together.
SAMPLE_ROWS = 2000

# Byte classes: letters and the bytes of non-ASCII characters stand for themselves, all else is a gap.
KEEP = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint8)


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of letter triples in the whole text, scaled to length 1."""
    raw = KEEP[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), dtype=np.uint8)]
    gap = raw == 0x20
    kept = raw[~(gap & np.concatenate([[False], gap[:-1]]))].astype(np.uint32)
    triples = (kept[:-2] << 16 | kept[1:-1] << 8 | kept[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(triples, minlength=CELLS).astype(np.float32))
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights (the last is the offset) of a linear support vector machine with squared hinge loss.

    ``y`` is 1 or -1; both sides weigh the same however many rows they have. Accelerated
    gradient steps start from zero, so equal rows give equal weights.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    rate = 1 / (4 + penalty)  # rows have a squared length of 2
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


@dataclass
class Vote:
    """A choice among ``names`` by one machine for each pair."""

    names: list[str]
    weights: np.ndarray  # a row for each pair, in the order of combinations(range(len(names)), 2)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        names = sorted(set(labels))
        rows = []
        for a, b in combinations(names, 2):
            own = (labels == a) | (labels == b)
            rows.append(fit_svm(x[own], np.where(labels[own] == a, 1, -1).astype(x.dtype)))
        return cls(names, np.array(rows, dtype=np.float32).reshape(len(rows), x.shape[1] + 1))

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the index of the name with most support, and its mean support (0 to 1)."""
        support = np.zeros((len(x), len(self.names)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for (a, b), m in zip(combinations(range(len(self.names)), 2), margins.T, strict=True):
            p = 1 / (1 + np.exp(-4 * np.clip(m, -50, 50)))
            support[:, a] += p
            support[:, b] += 1 - p
        support = support / max(1, len(self.names) - 1) if len(self.names) > 1 else support + 1
        best = support.argmax(axis=1)
        return best, support[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    """The vote on the family and, for each family, the vote on the language."""

    families: Vote
    languages: dict[str, Vote]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(c.lower(), c) for c in langs], dtype=object)
        return cls(Vote.fit(x, family), {f: Vote.fit(x[family == f], langs[family == f]) for f in sorted(set(family))})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        which, score = self.families.choose(x)
        out = np.full(len(x), UNKNOWN, dtype=object)
        for i, family in enumerate(self.families.names):
            if (own := which == i).any():
                vote = self.languages[family]
                best, sure = vote.choose(x[own])
                out[own] = np.array(vote.names, dtype=object)[best]
                score[own] *= sure
        return out, score


def has_letters(text: Column | str) -> Column:
    """Whether a text has any letter, by the classes of characters that LETTER takes; false for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"[\p{L}\p{Nl}\p{No}]")


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model fitted on about ``sample_rows`` of the labelled texts, as many of each language as there are up to its share.

    Copies of a text count once, and each language is learned from one text at least. The sample
    depends only on the texts, so reruns agree. Rows without a language or letters are left out;
    None if no others exist.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & has_letters("text"))
    rows = rows.withColumn("h", F.xxhash64("text"))
    distinct = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not distinct:
        return None
    share = max(1, sample_rows // len(distinct))
    # The smallest hashes of a language lie below this bound. It lets twice as many through as are taken, so an estimated count will do.
    below = {code: min((1 << 63) - 1, (1 << 64) * (2 * share + 50) // max(1, n) - (1 << 63)) for code, n in distinct.items()}
    bounds = F.from_json(F.lit(json.dumps(below)), "map<string, bigint>")

    @F.pandas_udf("binary")
    def profiles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: profile(t).astype(np.float16).tobytes())

    near = rows.where(F.col("h") <= bounds[F.col("lang")]).groupBy("lang", "h").agg(F.first("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    sample = near.select("lang", "h", profiles("text").alias("x")).withColumn("place", place).where(F.col("place") <= share)
    got = sorted(sample.select("lang", "h", "x").collect(), key=lambda r: (r["h"], r["lang"]))
    x = np.array([np.frombuffer(r["x"], dtype=np.float16) for r in got]).astype(np.float32)
    return LanguageModel.fit(x, np.array([r["lang"] for r in got], dtype=object))


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` and its ``score`` between 0 and 1.

    Each whole text is read. Null texts and texts without letters get ``und`` and 0, as all do without a model.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            ready = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model else []
            for at in range(0, len(ready), 512):
                part = ready[at : at + 512]
                langs[part], scores[part] = model.predict(np.array([profile(texts.iloc[i]) for i in part]))
            yield pd.DataFrame({"lang": langs, "score": scores})

    made = free_name(docs, "_language")
    return docs.withColumn(made, identify(F.col(text))).drop(into).withColumnRenamed(made, into)
