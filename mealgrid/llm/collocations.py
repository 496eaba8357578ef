"""Phrases whose words occur together far more often than by themselves.

Texts are cut where their words say so (prefix-free parsing): a chunk ends before a run of
``OVERLAP`` words with a certain hash, and goes on over these words, with which the next one
starts.  Equal passages are cut alike wherever they stand, so chunks form a dictionary in which copied
text appears once, with the number of times it occurs.  Phrases are then counted in each different
chunk, weighted by that number; those that start in the overlap belong to the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table, stored
from mealgrid.llm.words import BYTE_VALUES, Texts, hash_spans, mixed, texts, windows, words

LONGEST = 4
OVERLAP = LONGEST - 1
# One run of words in this many ends a chunk.
CHUNK_WORDS = 64
# The filter of frequent pairs has this many bits at most: 8 MB.
FILTER_BITS = 1 << 26

SPACE, BREAK = 0x20, 0x0A
# Capital letters become small ones, and marks that end a piece become line breaks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[list(b".,;:!?\x0a\x0b\x0c\x0d")] = BREAK


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a column of texts."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64).tobytes()),
                                            pa.py_buffer(picked.tobytes())).cast(pa.string())


def pieces_of(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of plain texts, rewritten with one space or line break after each.

    Gives the bytes, where each word starts in them (and after the last one their length), the bounds of
    the texts in words, and those of the pieces.
    """
    found = words(part)
    breaks = np.concatenate([[0], np.cumsum(part.data == BREAK)])[found.starts]
    owner = found.owner()
    first = np.ones(len(owner) + 1, bool)
    first[1:-1] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    sizes = found.ends - found.starts + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(part.data, np.uint8(SPACE))[np.repeat(found.starts - at[:-1], sizes) + np.arange(at[-1])]
    data[at[1:] - 1] = np.where(first[1:], BREAK, SPACE)
    return data, at, found.bounds, np.flatnonzero(first)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key first occurs, and the sum of its times."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)])
    return order[new], np.add.reduceat(times[order], new) if len(new) else times[:0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            data, at, bounds, piece = pieces_of(part._replace(data=PLAIN[part.data]))
            hashes = hash_spans(BYTE_VALUES[data], at[:-1], at[1:] - 1)
            seed, key = windows(hashes, piece, OVERLAP)
            cut = np.zeros(len(hashes) + 1, bool)
            cut[seed[key % np.uint64(CHUNK_WORDS) == 0]] = True
            cut[bounds] = True
            cuts = np.flatnonzero(cut)
            if len(cuts) < 2:
                continue
            last, ends = cuts[1:] - 1, piece[1:]
            over = np.minimum(ends[np.searchsorted(ends, last, "right")], cuts[1:] + OVERLAP) - cuts[1:]
            owner = np.searchsorted(bounds, cuts[:-1], "right") - 1 + part.first
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner)), spans(data, at[cuts[:-1]], at[cuts[1:] + over] - 1),
                 pa.array(over), pa.array(np.diff(cuts))], ["lang", "chunk", "over", "n_words"])


def dictionary(docs: DataFrame) -> DataFrame:
    """All different chunks of each language: chunk, over (its last words that
    belong to the next one), n_words (those that don't), and times, how often it occurs."""
    return (docs.select("lang", "text").mapInArrow(_chunks, "lang string, chunk string, over long, n_words long")
            .groupBy("lang", "chunk", "over", "n_words").agg(F.count("*").alias("times")))


class ChunkWords(NamedTuple):
    """The words of some chunks: their bytes, where each starts, hashes, bounds of pieces, and for each word the row
    of its chunk, whether it isn't overlap, a number for its language, and how often its chunk occurs."""

    data: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    row: np.ndarray
    own: np.ndarray
    salt: np.ndarray
    times: np.ndarray


def _chunk_words(batch: pa.RecordBatch) -> Iterator[ChunkWords]:
    salts, times, over = (batch.column(c).to_numpy() for c in ("salt", "times", "over"))
    for part in texts(batch.column("chunk")):
        data, at, bounds, pieces = pieces_of(part)
        n = len(at) - 1
        chunk = np.searchsorted(bounds, np.arange(n), "right") - 1
        row = chunk + part.first
        yield ChunkWords(data, at, hash_spans(BYTE_VALUES[data], at[:-1], at[1:] - 1), pieces, row,
                         np.arange(n) < bounds[chunk + 1] - over[row], mixed(salts.astype(np.uint64))[row], times[row])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c in _chunk_words(batch):
            start, key = windows(c.hashes, c.pieces, 2)
            key, start = (key ^ c.salt[start])[c.own[start]], start[c.own[start]]
            first, total = summed(key, c.times[start])
            yield pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(total)], ["pair", "times"])


def _phrases(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words, and phrases in which every pair of neighbours may be frequent."""
    for batch in batches:
        for c in _chunk_words(batch):
            n = len(c.hashes)
            start, key = windows(c.hashes, c.pieces, 2)
            bit = (key ^ c.salt[start]) & np.uint64(FILTER_BITS - 1)
            joined = np.zeros(n + OVERLAP, bool)
            joined[start] = frequent[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
            fits = c.own
            for size in range(1, LONGEST + 1):
                if size > 1:
                    fits = fits & joined[size - 2:n + size - 2]
                start = np.flatnonzero(fits)
                first, total = summed(hash_spans(c.hashes, start, start + size) ^ c.salt[start], c.times[start])
                start = start[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(c.row[start])), spans(c.data, c.at[start], c.at[start + size] - 1),
                     pa.array(np.full(len(start), size, np.int32)), pa.array(total)], ["lang", "phrase", "size", "times"])


def frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash of a pair that occurs ``least`` times; others may share it.

    Its size is fixed.  With many more frequent pairs than bits it lets every phrase through, which
    costs time and changes no count.
    """
    bit = F.col("pair").bitwiseAND(F.lit(FILTER_BITS - 1))
    counts = chunks.select("chunk", "over", "times", "salt").mapInArrow(_pairs, "pair long, times long")
    found = (counts.groupBy("pair").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
             .groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
             .toArrow())
    out = np.zeros(FILTER_BITS >> 6, np.uint64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def count_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """Words and phrases of up to ``LONGEST`` words that occur ``least`` times in a language."""
    chunks = chunks.withColumn("salt", F.xxhash64("lang"))
    frequent = frequent_pairs(chunks, least)
    return (chunks.select("lang", "chunk", "over", "times", "salt")
            .mapInArrow(lambda batches: _phrases(batches, frequent), "lang string, phrase string, size int, times long")
            .groupBy("lang", "phrase", "size").agg(F.sum("times").alias("a")).where(F.col("a") >= least))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, by how seldom their parts occur apart.

    Words are separated by spaces and tabs, and a phrase doesn't cross a full stop, comma, colon, semicolon,
    exclamation or question mark or line break; A-Z count as small letters.  A phrase is cut in two where its score
    is lowest: 2,000,000 a / (l + r), rounded down, for a occurrences of the phrase, l of its first and r of its
    second part.  A phrase with fewer than ``least`` occurrences is left out, and so is one of which
    ``inside`` per cent occur within one longer phrase.  Gives lang, rank (from 1), phrase, a, l, r, n (all
    words of the language) and score.

    A null language is ``und``; null and empty texts hold no words; repeated rows count each time; an empty
    table gives an empty one; other columns are ignored, whatever their names.
    """
    chunks = stored(dictionary(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")), "phrase-chunks")
    n = chunks.groupBy("lang").agg(F.sum(F.col("n_words") * F.col("times")).alias("n"))
    counts = stored(count_phrases(chunks, least), "phrase-counts")
    phrases = counts.where("size > 1").withColumn("_words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("_words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "_words", "size")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("_left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)").cast("long")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    inner = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    longer = (phrases.where("size > 2").select("lang", "a", F.explode(F.array(*[
        F.when((F.col("size") > size) & (F.col("size") >= start + size - 1), part(F.lit(start), F.lit(size))) for start, size in inner])).alias("phrase"))
        .where(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(n, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
