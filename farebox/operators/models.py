"""Model frame, temporal split, regression fits and holdout metrics (Spark MLlib).

The feature vector is assembled by MLlib's indexer, one-hot encoder and
assembler, so one-hot slots stay sparse: the normal-equation fit then costs
O(nnz^2) per row rather than O(d^2). Fits aggregate the Gram matrix on the
executors; only the d x d system reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """An ordered feature layout: each input is numeric or categorical with its labels."""

    inputs: tuple[tuple[str, tuple[str, ...] | None], ...]

    def slot_names(self) -> list[str]:
        names = []
        for col, labels in self.inputs:
            if labels is None:
                names.append(col)
            else:
                names += [f"{col}={v}" for v in labels[:-1]]
        return names


def assemble(df: DataFrame, spec: FeatureSpec, keep: Sequence[str], output: str = "features",
             handle_invalid: str = "skip") -> DataFrame:
    """Add the feature vector (indexers from fixed vocabularies, K - 1 slot one-hots, assembler).

    Keeps ``output`` plus ``keep``. With 'skip', rows with a NULL in any input are
    dropped; with 'error' they raise. Unseen category values always raise. The
    one-hot sizes come from the indexer's column metadata, so no pass over the data
    is needed to build the encoders.
    """
    inputs = [c for c, _ in spec.inputs]
    if handle_invalid == "skip":
        df = df.dropna(subset=inputs)
    cats = [(c, labels) for c, labels in spec.inputs if labels is not None]
    slotted = [c for c, labels in cats if len(labels) > 1]  # a single category has no slot
    if cats:
        for c, labels in cats:
            df = StringIndexerModel.from_labels(
                list(labels), inputCol=c, outputCol=f"{c}__idx", handleInvalid="error"
            ).transform(df)
    if slotted:
        encoder = OneHotEncoder(
            inputCols=[f"{c}__idx" for c in slotted], outputCols=[f"{c}__vec" for c in slotted], dropLast=True
        )
        df = encoder.fit(df).transform(df)
    assembled = [c if labels is None else f"{c}__vec" for c, labels in spec.inputs if labels is None or c in slotted]
    df = VectorAssembler(inputCols=assembled, outputCol=output, handleInvalid=handle_invalid).transform(df)
    return df.select(output, *keep)


def temporal_split(df: DataFrame, train_months: tuple[int, int], test_month: int, month: str = "month") -> DataFrame:
    """Add ``split``: 'train' for months in the closed train range, 'test' for the test month; others removed."""
    lo, hi = train_months
    m = F.col(month)
    split = F.when(m.between(lo, hi), F.lit("train")).when(m == test_month, F.lit("test"))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def require_rows(counts: dict[str, int]) -> None:
    """Fail clearly when a split holds no rows."""
    empty = [k for k, v in counts.items() if not v]
    if empty:
        raise ValueError(f"empty split(s): {', '.join(empty)}; the model needs rows in every split")


def slot_summary(features: str = "features") -> Column:
    """An aggregate over training rows, for each group if wanted: what :func:`slots_told_by` needs to know of them."""
    return Summarizer.metrics("numNonZeros", "variance", "count").summary(F.col(features))


def telling_slots(train: DataFrame, spec: FeatureSpec) -> list[int]:
    """:func:`slots_told_by` the training rows, in one pass."""
    return slots_told_by(train.select(slot_summary().alias("s")).first()["s"], spec)


def slots_told_by(seen: Row, spec: FeatureSpec) -> list[int]:
    """The slots of ``features`` that least squares can tell from the intercept, judging by the :func:`slot_summary` of the training rows.

    Slots with one value everywhere say nothing. Where a column's all-zero category is absent from the training rows,
    its slots add up to the intercept and least squares has many solutions, most of them absurd for that category.
    Leaving out the column's most frequent slot picks the solution that treats unseen categories like the most frequent one.
    """
    filled, varies = list(seen["numNonZeros"]), [v > 0 for v in seen["variance"]]
    at = 0
    for _, labels in spec.inputs:
        width = 1 if labels is None else len(labels) - 1
        slots = range(at, at + width)
        if labels is not None and width and sum(filled[i] for i in slots) >= seen["count"]:
            varies[max(slots, key=lambda i: filled[i])] = False
        at += width
    return [i for i, v in enumerate(varies) if v] or [0]


def keep_slots(frame: DataFrame, slots: Sequence[int], out: str = "held_features") -> DataFrame:
    """``frame`` with ``out``: the features in ``slots`` alone."""
    return VectorSlicer(inputCol="features", outputCol=out, indices=list(slots)).transform(frame)


def hold_unseen(frame: DataFrame, train: DataFrame, spec: FeatureSpec, out: str = "held_features") -> DataFrame:
    """``frame`` with ``out``: the features, made safe for categories that ``train`` never saw (see :func:`telling_slots`)."""
    return keep_slots(frame, telling_slots(train, spec), out)


def fit_regression(train: DataFrame, label: str, reg_param: float = 0.0, elastic_net: float = 0.0,
                   features: str = "features") -> LinearRegressionModel:
    """Squared-error linear regression with intercept; MLlib defaults otherwise (standardised penalties)."""
    lr = LinearRegression(
        featuresCol=features, labelCol=label, regParam=reg_param, elasticNetParam=elastic_net,
        fitIntercept=True, standardization=True, tol=1e-12, maxIter=1000,
    )
    return lr.fit(train)


def predict(model: LinearRegressionModel, df: DataFrame, label: str) -> DataFrame:
    """(label, prediction) with prediction = intercept + coefficients . features."""
    return model.transform(df).select(label, "prediction")


def metrics(scored: DataFrame, label: str, prediction: str = "prediction", features: str | None = None) -> dict:
    """rows, SSE, RMSE and R^2 = 1 - SSE/SST about the scored rows' mean (None when SST = 0), in one pass.

    With ``features`` the same pass also returns the population variance of
    every feature slot (``slot_var``) and of the label (``label_var``), the
    statistics of the penalised objective.
    """
    s = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"), F.var_pop(label).alias("var")]
    if features:
        aggs.append(Summarizer.metrics("variance").summary(F.col(features)).alias("slots"))
    row = s.agg(*aggs).first()
    n = row["rows"]
    if not n:
        return {"rows": 0, "rmse": None, "r2": None, "sse": None}
    sst = row["var"] * n
    out = {
        "rows": n,
        "sse": row["sse"],
        "rmse": math.sqrt(row["sse"] / n),
        "r2": None if sst == 0 else 1.0 - row["sse"] / sst,
        "label_var": row["var"],
    }
    if features:
        scale = (n - 1) / n if n > 1 else 0.0
        out["slot_var"] = [max(v * scale, 0.0) for v in row["slots"]["variance"].toArray()]
    return out


def grouped_metrics(scored: DataFrame, label: str, group: str, prediction: str = "prediction") -> DataFrame:
    """Per ``group``: rows, RMSE and R^2 about the group's own label mean (NULL when SST = 0), one grouped pass."""
    s = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    g = s.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"), F.var_pop(label).alias("var")
    )
    sst = F.col("var") * F.col("rows")
    return g.select(
        group,
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        F.when(sst != 0, 1 - F.col("sse") / sst).alias("r2"),
    )


def penalised_objective(model: LinearRegressionModel, fit: dict, reg_param: float, elastic_net: float) -> float:
    """(1/2n) SSE + lambda (alpha sum s_j |w_j| + (1 - alpha)/(2 s_y) sum s_j^2 w_j^2).

    ``fit`` is :func:`metrics` of the training rows with ``features`` given, so
    s_j and s_y are population standard deviations over the training rows.
    """
    sd = [math.sqrt(v) for v in fit["slot_var"]]
    w = model.coefficients.toArray()
    l1 = sum(s * abs(x) for s, x in zip(sd, w))
    sy = math.sqrt(fit["label_var"]) if fit["label_var"] else 0.0
    l2 = sum((s * x) ** 2 for s, x in zip(sd, w)) / (2 * sy) if sy > 0 else 0.0
    return float(fit["sse"] / (2 * fit["rows"]) + reg_param * (elastic_net * l1 + (1 - elastic_net) * l2))


def as_array(df: DataFrame, features: str = "features") -> DataFrame:
    """The vector column as array<double>, for plain-type output."""
    return df.withColumn(features, vector_to_array(F.col(features)))
