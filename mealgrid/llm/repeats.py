"""Remove long passages that an earlier document has already told."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table, stored
from mealgrid.llm.words import BYTE_VALUES, Texts, Words, covered, hash_spans, texts, windows, words

LENGTH = 50
SEED_LENGTH = 16


def _word_hashes(part: Texts) -> tuple[Words, np.ndarray]:
    found = words(part)
    return found, hash_spans(BYTE_VALUES[part.data], found.starts, found.ends)


def blocks(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into overlapping blocks at places that their content alone decides.

    Every window of ``LENGTH`` words has a seed: the smallest hash among its runs of
    ``SEED_LENGTH`` words.  Neighbouring windows with one seed form a block, so two texts that share
    a window both have a block with its seed.  Gives first window, number of windows,
    seed and hash of each block.
    """
    at, _ = windows(hashes, bounds, LENGTH)
    if not len(at):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    grams = hash_spans(hashes, *(lambda i: (i, i + SEED_LENGTH))(np.arange(len(hashes) - SEED_LENGTH + 1)))
    width, span, least = LENGTH - SEED_LENGTH + 1, 1, grams
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[at], least[at + width - span])
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(at) != 1)))
    count = np.diff(np.append(first, len(at)))
    return at[first], count, least[first], hash_spans(hashes, at[first], at[first] + count + LENGTH - 1)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            found, hashes = _word_hashes(part)
            start, count, seed, block = blocks(hashes, found.bounds)
            owner = np.searchsorted(found.bounds, start, "right") - 1
            take = pa.array(owner + part.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(take), batch.column("_text").take(take), pa.array(start - found.bounds[owner]),
                 pa.array(count), pa.array(seed.view(np.int64)), pa.array(block.view(np.int64))],
                ["_id", "_text", "start", "count", "seed", "block"])


def _ranges(column: pa.Array, part: Texts, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window named by the (start, count) lists of the texts, and its place in the list."""
    lists = column.slice(part.first, part.last - part.first)
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy())
    start, count = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
    entry = np.repeat(np.arange(len(start)), count)
    return (bounds[owner] + start)[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count), entry


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            found, hashes = _word_hashes(part)
            at, entry = _ranges(batch.column("_parts"), part, found.bounds)
            owner = np.searchsorted(found.bounds, at, "right") - 1
            start, _, block = batch.column("_parts").slice(part.first, part.last - part.first).flatten().flatten()
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(owner + part.first)), block.take(pa.array(entry)),
                 pa.array(at - found.bounds[owner] - start.to_numpy()[entry]),
                 pa.array(hash_spans(hashes, at, at + LENGTH).view(np.int64))], ["_id", "block", "offset", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            found = words(part)
            at, _ = _ranges(batch.column("_parts"), part, found.bounds)
            gone = covered(at, LENGTH, len(found.starts))
            left = np.flatnonzero(~gone)
            owner = found.owner()[left]
            # Of each kept word its bytes, and one more for a space if another word follows.
            more = np.append(owner[1:] == owner[:-1], False) if len(left) else np.zeros(0, bool)
            data = np.append(part.data, np.uint8(32))
            size = found.ends[left] - found.starts[left] + more
            ends = np.cumsum(size)
            out = data[np.repeat(found.starts[left] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
            out[ends[more] - 1] = 32
            lengths = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(part.offsets)))]
            kept = pa.LargeStringArray.from_buffers(len(lengths) - 1, pa.py_buffer(lengths.astype(np.int64).tobytes()),
                                                    pa.py_buffer(out.tobytes())).cast(pa.string())
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc").slice(part.first, part.last - part.first), pa.array(np.diff(found.bounds)),
                 pa.array(removed), kept], ["_doc", "n_words", "n_removed", "kept_text"])


def repeated_parts(docs: DataFrame) -> DataFrame:
    """Factors of at least ``LENGTH`` words that documents copy from ones with a smaller id.

    Every document is parsed relative to an index of all blocks of all documents, which
    names the first document of each block.  A block seen before is one factor.  Where
    the parse leaves off, a copied passage may still reach into the next block; so of blocks that
    differ but share a seed, each window is looked up by itself, and what is found holds wherever
    the document has that block.  Gives _id, _text (hash of
    the text), start, count and source: windows start .. start+count-1 also start in source.
    """
    index = stored(docs.mapInArrow(_index, "_id long, _text long, start long, count long, seed long, block long"),
                   "repeat-blocks")
    first = stored(index.groupBy("block").agg(
        F.min(F.struct("_id", "_text", "start", "count")).alias("first"), F.min("seed").alias("seed"),
        F.max("_id").alias("last")), "repeat-index")
    again = first.where(F.col("last") > F.col("first._id")).select("block", F.col("first._id").alias("source"))
    whole = index.join(again, "block").where(F.col("_id") > F.col("source")).select("_id", "_text", "start", "count", "source")
    seeds = (first.groupBy("seed").agg(F.min("first._id").alias("a"), F.max("first._id").alias("b"))
             .where(F.col("a") < F.col("b")).select("seed"))
    open_ends = (first.join(seeds, "seed").groupBy("first._id", "first._text")
                 .agg(F.collect_list(F.struct("first.start", "first.count", "block")).alias("_parts")))
    looked_up = stored(docs.join(open_ends, ["_id", "_text"]).dropDuplicates(["_id", "_text"])
                       .mapInArrow(_windows_of, "_id long, block long, offset long, window long"), "repeat-windows")
    sources = (looked_up.groupBy("window").agg(F.min("_id").alias("source"), F.max("_id").alias("last"))
               .where(F.col("last") > F.col("source")).drop("last"))
    found = (looked_up.join(stored(sources, "repeat-sources"), "window").where(F.col("_id") > F.col("source"))
             .groupBy("_id", "block").agg(F.collect_list(F.struct("offset", "source")).alias("_found")))
    single = (index.join(found, ["_id", "block"]).select("_id", "_text", "start", F.explode("_found").alias("_at"))
              .select("_id", "_text", (F.col("start") + F.col("_at.offset")).alias("start"), F.lit(1).cast("long").alias("count"),
                      F.col("_at.source").alias("source")))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Documents without passages of ``LENGTH`` words or more that start in one with a smaller id.

    Adds n_words, n_removed and kept_text, the words left, joined by spaces.  ``keep`` names the
    columns to return, by default all.

    Null and empty texts have no words; shorter texts lose nothing; of documents with equal texts
    the smallest id keeps its words; rows with the same id, or a null one (taken as the
    largest), don't take words from each other; columns named like a result column are replaced.
    """
    own = ("n_words", "n_removed", "kept_text")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
                        F.xxhash64("text").alias("_text"), "text", F.struct(*keep).alias("_doc"))
    parts = (repeated_parts(keyed.select("_id", "_text", "text")).groupBy("_id", "_text")
             .agg(F.collect_set(F.struct("start", "count")).alias("_parts")))
    rows = keyed.join(parts, ["_id", "_text"], "left").select("_doc", "text", "_parts")
    return rows.mapInArrow(_cut, f"_doc {rows.schema['_doc'].dataType.simpleString()}, n_words long, n_removed long, "
                                 "kept_text string").select("_doc.*", *own)


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    left = without_repeats(read_table(spark, folder, "documents"), keep=["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
