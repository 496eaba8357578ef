"""Toxicity by compression distance: which of two dictionaries shortens a passage more."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.quality import in_fold
from mealgrid.llm.tables import read_table, sampled
from mealgrid.llm.words import BYTE_VALUES, Texts, hash_spans, mixed, texts, words

WINDOW = 14
ORDINARY_BYTES = 16384
# The ordinary dictionary is trained on about this many windows at most, evenly spread over the sample.
PIECES = 50_000
THRESHOLD = 0.3
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAINS = (3, 4, 5, 6, 7)
SEGMENT = range(5, 13)


class Model(NamedTuple):
    """Two dictionaries, and the weights that turn a text's window gains into a score."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstd.ZstdCompressor]:
        settings = zstd.ZstdCompressionParameters.from_level(
            3, strategy=zstd.STRATEGY_LAZY2, min_match=3, search_log=3, write_content_size=0, write_dict_id=0,
            write_checksum=0)
        return [zstd.ZstdCompressor(compression_params=settings, dict_data=zstd.ZstdCompressionDict(
            d, dict_type=zstd.DICT_TYPE_RAWCONTENT)) for d in (self.toxic, self.ordinary)]


def _windows(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, and start, end and text of every ``WINDOW`` words in a row."""
    found = words(part)
    number = np.arange(len(found.starts)) - np.repeat(found.bounds[:-1], np.diff(found.bounds))
    first = np.flatnonzero(number % WINDOW == 0)
    last = np.append(first[1:], len(found.starts)) - 1
    return LOWER[part.data], found.starts[first], found.ends[last], found.owner()[first]


def window_gains(part: Texts, compressors: list[zstd.ZstdCompressor]) -> np.ndarray:
    """One row per text: its best window gains and how many of its windows gain how much.

    A window's gain is the number of bytes that the toxic dictionary saves over the ordinary one.
    """
    data, starts, ends, owner = _windows(part)
    n = len(part.offsets) - 1
    gains = np.zeros(0)
    if len(starts):
        segments = np.stack([starts, ends - starts], axis=1).astype(np.uint64).tobytes()
        held = zstd.BufferWithSegments(data.tobytes(), segments)
        toxic, ordinary = ([len(x) for x in c.multi_compress_to_buffer(held)] for c in compressors)
        gains = np.array(ordinary, float) - np.array(toxic, float)
    order = np.lexsort((-gains, owner))
    ranked = np.append(gains[order], 0)
    first = np.searchsorted(owner[order], np.arange(n))
    count = np.bincount(owner, minlength=n)
    best = np.stack([np.where(count > k, ranked[np.minimum(first + k, len(ranked) - 1)], 0).clip(0, 12) for k in range(4)], axis=1)
    share = np.stack([np.sqrt(np.bincount(owner, gains >= g, n) / np.maximum(count, 1)) for g in GAINS], axis=1)
    return np.hstack([best / 10, (best / 10) ** 2, share, np.log1p(count)[:, None] / 10, np.ones((n, 1))])


def _contexts(sample: list[str], among: set[str] | None = None) -> tuple[Counter, int]:
    """For each word after how many different ones it occurs, and the sum of that.

    Counting pairs rather than places keeps passages that were copied often from standing out.
    ``among`` limits the words, but not the sum, to those that begin with one of its segments.
    """
    spelled, pairs = {}, [[] for _ in range(16)]
    for part in texts(pa.array(sample, pa.string())):
        found, data = words(part), LOWER[part.data]
        hashes = hash_spans(BYTE_VALUES[data], found.starts, found.ends)
        before = np.append(np.uint64(0), hashes)[:-1]
        before[found.bounds[:-1][np.diff(found.bounds) > 0]] = 0
        different, first = np.unique(hashes, return_index=True)
        for h, i in zip(different.tolist(), first):
            word = data[found.starts[i]:found.ends[i]].tobytes().decode()
            if h not in spelled and (among is None or f" {word} "[:SEGMENT[0]] in among):
                spelled[h] = word
        key, first = np.unique(mixed(before) + hashes, return_index=True)
        both = np.stack([key, hashes[first]])
        # Equal words fall into the same of several shares, each small enough to sort.
        for share, rows in enumerate(pairs):
            rows.append(both[:, both[1] % np.uint64(len(pairs)) == share])
    counts, total = Counter(), 0
    for rows in pairs:
        key, following = np.concatenate([np.zeros((2, 0), np.uint64), *rows], axis=1)
        word, n = np.unique(following[np.unique(key, return_index=True)[1]], return_counts=True)
        counts.update({spelled[w]: k for w, k in zip(word.tolist(), n.tolist()) if w in spelled})
        total += int(n.sum())
    return counts, total


def _segments(contexts: Counter, among: set[str] | None = None) -> Counter:
    """The contexts of all words that begin with a segment, for each segment (``among`` some)."""
    counts = Counter()
    for word, n in contexts.items():
        spaced = f" {word} "
        for size in SEGMENT:
            if size <= len(spaced) and (among is None or spaced[:size] in among):
                counts[spaced[:size]] += n
    return counts


def toxic_dictionary(toxic: list[str], ordinary: list[str], least: float = 8.0) -> bytes:
    """Word beginnings that toxic text has far more often than ordinary text, the surest last.

    ``least`` is how many standard errors the two shares must lie apart.  A beginning gives
    way to a longer one that has most of its occurrences.
    """
    toxic_words, n = _contexts(toxic)
    a = Counter({s: k for s, k in _segments(toxic_words).items() if k >= 5})
    ordinary_words, m = _contexts(ordinary, set(a))
    n, m = max(n, 1), max(m, 1)
    b = _segments(ordinary_words, set(a))

    def apart(s: str) -> float:
        both = (a[s] + b[s] + 1) / (n + m)
        return (a[s] / n - b[s] / m) / np.sqrt(both * (1 / n + 1 / m))

    clear = {s for s in a if apart(s) > least}
    longer = Counter()
    for s in clear:
        longer[s[:-1]] = max(longer[s[:-1]], a[s])
    return "".join(sorted((s for s in clear if longer[s] < 0.7 * a[s]), key=lambda s: (apart(s), s))).encode()


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Train both dictionaries and calibrate the score by logistic regression."""
    if not toxic or not ordinary:
        return Model(b" " * 8, b" " * 8, np.append(np.zeros(14), -3.0))
    every, pieces = 1 + sum(map(len, ordinary)) // (PIECES * WINDOW * 6), []
    for part in texts(pa.array(ordinary)):
        data, starts, ends, _ = _windows(part)
        pieces += [data[i:j].tobytes() for i, j in zip(starts[::every], ends[::every])]
    try:
        common = zstd.train_dictionary(ORDINARY_BYTES, pieces).as_bytes()
    except zstd.ZstdError:  # too little text to train on
        common = b" ".join(pieces)[:ORDINARY_BYTES]
    common = common or b" " * 8
    marks = toxic_dictionary(toxic, ordinary)
    # Both end alike and are equally long, so a window gains by toxic matches only.
    filler = (common * (len(marks) // len(common) + 1))[:len(marks)]
    model = Model(marks + common, filler + common, np.zeros(0))
    compressors = model.compressors()
    x = np.vstack([window_gains(part, compressors) for part in texts(pa.array(toxic + ordinary))])
    y = np.append(np.ones(len(toxic)), np.zeros(len(ordinary)))
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w - np.linalg.solve(bend, x.T @ (p - y) + 1e-2 * w)
    return model._replace(weights=w)


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, sample: int = 8_000,
                   longest: int = 100_000, sample_bytes: int = 32_000_000) -> DataFrame:
    """Score every document's toxicity from 0 to 1.

    ``labels`` has doc_id and toxic (0 or 1) of the documents to learn from.  Dictionaries and
    calibration are fitted on about ``sample`` labelled documents at most, with about ``sample_bytes`` of text
    in all and up to ``longest`` characters each, chosen by hashes of their ids; then every window of every
    whole text is compressed with both dictionaries.  ``keep`` names the columns to
    return, by default all.

    Null and empty texts have no windows and get the score of a text without findings.
    Without labels of both kinds nearly nothing is toxic.  Null labels and ids teach
    nothing; repeated rows score alike; a column named score is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("toxic").alias("toxic")))
    # The sample is small however many labels there are, so no text is shuffled to find its own.
    found = (docs.where(F.length("text") <= longest).select(F.col("doc_id").alias("_id"), "text")
             .join(F.broadcast(sampled(known, "_id", sample)), "_id").dropDuplicates(["_id"]))
    size, rows = found.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    picked = sampled(found, "_id", max(1, rows * sample_bytes // max(size or 0, sample_bytes))).select("text", "toxic").collect()
    model = fit([r.text for r in picked if r.toxic], [r.text for r in picked if not r.toxic])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            for part in texts(batch.column("text")):
                score = 1 / (1 + np.exp(-np.clip(window_gains(part, compressors) @ model.weights, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_doc").slice(part.first, part.last - part.first), pa.array(score)], ["_doc", "score"])

    rows = docs.select(F.struct(*keep).alias("_doc"), "text")
    return (rows.mapInArrow(scored, f"_doc {rows.schema['_doc'].dataType.simpleString()}, score double")
            .select("_doc.*", "score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    held_out: Column = in_fold("doc_id", 4, 2)
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out),
                            keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
