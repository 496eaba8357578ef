"""Quality classifier learned from trusted documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.measures import measure
from mealgrid.llm.tables import read_table, sampled, stored
from mealgrid.llm.words import texts

FEATURES = ("symbols", "capitals", "marks", "echoes", "repeats", "repeated_lines", "sameness", "length", "word_length")
THRESHOLD = 0.3


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column per feature; an empty text is all zeros."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    root = np.sqrt
    return np.stack([
        root(counts["n_symbols"] / words), root(counts["n_upper"] / chars), root(counts["n_marks"] / words),
        root(counts["n_echoes"] / words), root(counts["n_repeat_words"] / words),
        root(counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1)),
        # Long texts repeat common words anyway; the root of the length allows for that.
        np.clip(1 - counts["n_distinct"] / words - 0.02 * root(counts["n_words"]), 0, 1),
        np.log1p(counts["n_words"]) / 10, np.log1p(counts["word_chars"] / words)], axis=1)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            values = features(measure(part)[0])
            rows = batch.drop_columns(["text"]).slice(part.first, part.last - part.first)
            column = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, "_features"])


class Model(NamedTuple):
    """A logistic model: the score is the sigmoid of features @ weights + bias."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, column: str) -> Column:
        terms = [F.lit(float(w)) * F.get(column, F.lit(i)) for i, w in enumerate(self.weights)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(sum(terms, F.lit(float(self.bias))))))


def _descend(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a linear model with logistic loss (Adam, full batches).

    The risk of calling text bad is known only for the mix of good and bad, so the good
    share is subtracted from it.  That difference estimates a loss, which can't be
    negative; where it is, the model has begun to fit the sample, and steps back.
    """
    positive, mix = (np.hstack([x, np.ones((len(x), 1))]) for x in (trusted, unlabelled))
    w, mean, square = (np.zeros(positive.shape[1]) for _ in range(3))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    softplus = lambda x: np.logaddexp(0, x)
    for step in range(1, steps + 1):
        p, u = positive @ w, mix @ w
        bad = softplus(u).mean() - prior * softplus(p).mean()
        bad_slope = mix.T @ sigmoid(u) / len(u) - prior * (positive.T @ sigmoid(p)) / len(p)
        good_slope = prior * (positive.T @ (sigmoid(p) - 1)) / len(p)
        slope = good_slope + bad_slope if bad >= 0 else -bad_slope
        slope = slope + 1e-4 * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled, from scores by any ranking of good over bad.

    Above a score that bad text never reaches, the unlabelled hold good text only, thinned
    by its share; so that share is the least ratio of the two tails, each widened
    by its sampling error.
    """
    levels = np.quantile(trusted, np.linspace(0.02, 0.9, 45))
    tail = lambda x: 1 - np.searchsorted(np.sort(x), levels) / len(x)
    slack = 1 / np.sqrt(len(trusted)) + 1 / np.sqrt(len(unlabelled))
    good, mix = tail(trusted), tail(unlabelled)
    best = np.argmin((mix + slack) / np.maximum(good, 1e-9))
    return float(np.clip(mix[best] / good[best], 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, steps: int = 1500) -> Model:
    """Learn from features of trusted and unlabelled texts; the class prior is estimated first."""
    if not len(trusted) or not len(unlabelled):
        return Model(np.zeros(len(FEATURES)), 0.0, 0.5)
    both = np.vstack([trusted, unlabelled])
    middle, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, mix = (trusted - middle) / spread, (unlabelled - middle) / spread
    first, _ = _descend(good, mix, 0.5, steps // 3)
    prior = estimate_prior(good @ first, mix @ first)
    weights, bias = _descend(good, mix, prior, steps)
    return Model(weights / spread, bias - float(middle @ (weights / spread)), prior)


def score_quality(docs: DataFrame, trusted: DataFrame, keep: list[str] | None = None, sample: int = 20_000,
                  usable: Column | None = None) -> DataFrame:
    """Score every document's quality from 0 to 1.

    ``trusted`` holds the doc_id of documents known to be good; no bad ones are needed.  The
    model is fitted on about ``sample`` trusted and ``sample`` unlabelled documents at most, chosen by
    hashes of their ids, and then scores every whole text.  ``usable``
    may keep rows out of the fit.  ``keep`` names the columns to return, by default all.

    Null and empty texts are scored like any other, as texts without words.  Without trusted
    documents every score is 0.5.  A null id is never trusted; repeated rows score alike; a
    column named score is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    ready = docs.select(F.struct(*keep).alias("_doc"), F.col("doc_id").alias("_id"), "text",
                        F.lit(True if usable is None else usable).alias("_usable"))
    head = f"_doc {ready.schema['_doc'].dataType.simpleString()}, _id {ready.schema['_id'].dataType.simpleString()}, _usable boolean, "
    rows = stored(ready.select("_doc", "_id", "_usable", "text").mapInArrow(_with_features, head + "_features array<double>"),
                  "quality-features")
    pool = rows.where("_usable").select("_id", "_features")
    ids = trusted.select(F.col("doc_id").alias("_id")).distinct()

    def first(df: DataFrame) -> np.ndarray:
        picked = sampled(df, "_id", sample).select("_features").collect()
        return np.array([r[0] for r in picked], float).reshape(-1, len(FEATURES))

    model = fit(first(pool.join(ids, "_id", "left_semi")), first(pool))
    return rows.select("_doc.*", model.score("_features").alias("score"))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the good ones among four fifths of the labels."""
    held_out = in_fold("doc_id", 5, 0)
    trusted = read_table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out)
    scored = score_quality(read_table(spark, folder, "documents"), trusted, keep=["doc_id"], usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
