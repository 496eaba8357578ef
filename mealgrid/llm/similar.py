"""Link documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.measures import seen_again
from mealgrid.llm.tables import read_table, stored
from mealgrid.llm.words import LOWER_VALUES, Texts, hash_spans, texts, windows, words
from mealgrid.operators.components import smallest_reachable

SHINGLE = 5
SIMILAR = (75, 100)
SKETCH = 30
BLOCK_SHINGLES = 4_000_000
COMMON_SAMPLE = 100_000
PAIRS_AT_ONCE = 2_000_000


def shingle_sets(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles in increasing order, and where each text's begin."""
    found = words(part)
    hashes = hash_spans(LOWER_VALUES[part.data], found.starts, found.ends)
    at, keys = windows(hashes, found.bounds, SHINGLE)
    n = np.diff(found.bounds)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    owner = np.append(found.owner()[at], short)
    keys = np.append(keys, hash_spans(hashes, found.bounds[short], found.bounds[short + 1]))
    new = ~seen_again(keys, owner)[1]
    owner, keys = owner[new], keys[new]
    order = np.lexsort((keys, owner))
    return keys[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(part.offsets)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            keys, bounds = shingle_sets(part)
            size = np.diff(bounds)
            total = np.append(np.uint64(0), np.cumsum(keys.view(np.uint64)))
            head = np.minimum(size, SKETCH)
            ends = np.cumsum(head)
            take = np.repeat(bounds[:-1] - (ends - head), head) + np.arange(head.sum())
            sketch = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(keys[take]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").slice(part.first, part.last - part.first), pa.array(size),
                 pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)), sketch],
                ["_id", "n_shingles", "set", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            keys, bounds = shingle_sets(part)
            sets = pa.array([keys[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
            rows = batch.drop_columns(["text"]).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([*rows.columns, sets], [*rows.schema.names, "keys"])


def common_shingles(docs: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that many documents hold, in increasing order, and their numbers in a sample."""
    def hashes(batches):
        for batch in batches:
            for part in texts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(part)[0])], ["hash"])

    share = max(8, count // COMMON_SAMPLE)
    found = (docs.where(F.pmod(F.xxhash64("_id"), F.lit(share)) == 0).mapInArrow(hashes, "hash long")
             .groupBy("hash").count().where(F.col("count") >= 4).toPandas().sort_values("hash"))
    return found["hash"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def prefixes(keys: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, common ones last, and how many each set has.

    They are as many as a linked set can lack, and one more: two linked sets share one of them.
    """
    size = np.diff(bounds)
    often = np.zeros(len(keys), np.int64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], keys), len(common[0]) - 1)
        often = np.where(common[0][at] == keys, common[1][at], 0)
    order = np.lexsort((often, np.repeat(np.arange(len(size)), size)))
    head = np.where(size > 0, size - -(-SIMILAR[0] * size // SIMILAR[1]) + 1, 0)
    ends = np.cumsum(head)
    return keys[order[np.repeat(bounds[:-1] - (ends - head), head) + np.arange(head.sum())]], head


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from different neighbourhoods in each list of rows with one hash, and how often they meet.

    Rows come sorted by hash and neighbourhood; a list may span batches.
    """
    names = ["hash", "hood", "_id", "size"]
    rest = np.zeros((4, 0), np.int64)

    def met(rows):
        hashes, hood, ids, size = rows
        n = len(ids)
        new_list = np.append(True, hashes[1:] != hashes[:-1])
        new_part = new_list | np.append(True, hood[1:] != hood[:-1])
        list_end = np.append(np.flatnonzero(new_list), n)[np.cumsum(new_list)]
        part_end = np.append(np.flatnonzero(new_part), n)[np.cumsum(new_part)]
        stops = np.cumsum(list_end - part_end)
        first = 0
        while first < n:
            done = stops[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(stops, done + PAIRS_AT_ONCE, "right")))
            length = (list_end - part_end)[first:last]
            a = np.repeat(np.arange(first, last), length)
            b = np.arange(len(a)) + np.repeat(part_end[first:last] - (np.cumsum(length) - length), length)
            near = SIMILAR[1] * np.minimum(size[a], size[b]) >= SIMILAR[0] * np.maximum(size[a], size[b])
            a, b = a[near], b[near]
            found = pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]),
                                  "sizes": size[a] + size[b], "larger": np.maximum(size[a], size[b])})
            yield pa.RecordBatch.from_pandas(found.groupby(["a", "b", "sizes", "larger"]).size().rename("shared").reset_index(),
                                             preserve_index=False)
            first = last

    for batch in batches:
        rest = np.concatenate([rest, np.array([batch.column(c).to_numpy() for c in names])], axis=1)
        whole = int(np.searchsorted(rest[0], rest[0, -1])) if rest.shape[1] else 0
        if whole:
            yield from met(rest[:, :whole])
            rest = rest[:, whole:]
    if rest.shape[1]:
        yield from met(rest)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("keys"), batch.column("other")):
            x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(SIMILAR[1] * both >= SIMILAR[0] * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def remaining_links(docs: DataFrame, hoods: DataFrame) -> DataFrame:
    """All links between documents of different neighbourhoods: a and b.

    ``docs`` has _id and text, ``hoods`` _id and hood.  Linked sets share one of their
    ``prefixes``, so only documents that meet there are compared.  What lies behind the
    prefixes bounds the intersection, so most pairs that meet by chance need no comparison.
    """
    common = common_shingles(docs, hoods.count())

    def first_shingles(batches):
        for batch in batches:
            for part in texts(batch.column("text")):
                keys, bounds = shingle_sets(part)
                heads, n = prefixes(keys, bounds, common)
                owner = np.repeat(np.arange(len(n)), n)
                yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(owner + part.first)), pa.array(heads),
                                                  pa.array(np.diff(bounds)[owner])], ["_id", "hash", "size"])

    held = docs.where(F.col("_id").isNotNull()).mapInArrow(first_shingles, "_id long, hash long, size long")
    shared = stored(held.withColumn("_n", F.count("*").over(Window.partitionBy("hash"))).where(F.col("_n") > 1).drop("_n"),
                    "shared-shingles")
    lists = shared.join(hoods, "_id").select("hash", "hood", "_id", "size").repartition("hash")
    met = (lists.sortWithinPartitions("hash", "hood").mapInArrow(_pairs, "a long, b long, sizes long, larger long, shared long")
           .groupBy("a", "b", "sizes", "larger").agg(F.sum("shared").alias("shared")))
    most = F.col("shared") + F.ceil(SIMILAR[0] * F.col("larger") / SIMILAR[1]) - 1
    pairs = stored(met.where((SIMILAR[0] + SIMILAR[1]) * most >= SIMILAR[0] * F.col("sizes")).select("a", "b").distinct(), "pairs")
    either = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    sets = stored(docs.join(either, "_id").mapInArrow(_sets, "_id long, keys binary"), "pair-sets")
    return (pairs.join(sets.withColumnRenamed("_id", "a"), "a")
            .join(sets.select(F.col("_id").alias("b"), F.col("keys").alias("other")), "b")
            .select("a", "b", "keys", "other").mapInArrow(_similar, "a long, b long"))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it reaches by links, found by T-occurrence search.

    A set linked with a query shares at least ``least`` of its elements.  The query's short
    inverted lists are merged and counted; the ``skip`` longest are only probed, by binary search,
    for sets that can still reach the number.  Sets that were reached are queries in turn,
    and leave the lists, so a group of near copies takes few passes, not one for each pair.
    """
    size = np.array([len(s) for s in sets])
    label = np.full(len(sets), -1)
    waiting: list[int] = []
    indexed = 0
    inverted = posting = np.zeros(0, np.int64)
    first = 0
    left = len(sets)
    while left:
        if not waiting:
            while label[first] >= 0:
                first += 1
            label[first] = first
            waiting, left = [first], left - 1
        query = waiting.pop()
        if not left:
            break
        if indexed == 0 or left < indexed / 2:
            rest = np.flatnonzero(label < 0)
            flat, owner = np.concatenate([sets[i] for i in rest]), np.repeat(rest, size[rest])
            order = np.argsort(flat, kind="stable")
            inverted, posting, indexed = flat[order], owner[order], len(rest)
        begin, end = (np.searchsorted(inverted, sets[query], side) for side in ("left", "right"))
        some = end > begin
        begin, end = begin[some], end[some]
        least = -(-SIMILAR[0] * size[query] // SIMILAR[1])
        if len(begin) < least:
            continue
        by_length = np.argsort(end - begin, kind="stable")
        longest = int((end - begin).max())
        skip = min(int(least / (0.05 * np.log2(longest + 1) + 1)), least - 1) if longest > 64 else 0
        short, long = by_length[:len(begin) - skip], by_length[len(begin) - skip:]
        length = end[short] - begin[short]
        stops = np.cumsum(length)
        merged = posting[np.repeat(begin[short] - (stops - length), length) + np.arange(stops[-1] if len(stops) else 0)]
        found, count = np.unique(merged, return_counts=True)
        able = (count >= least - skip) & (label[found] < 0)
        found, count = found[able], count[able]
        for i in long:
            if not len(found):
                break
            one = posting[begin[i]:end[i]]
            count += one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
        union = size[query] + size[found] - count
        new = found[SIMILAR[1] * count >= SIMILAR[0] * union]
        label[new] = label[query]
        waiting += new.tolist()
        left -= len(new)
    return label


def _links(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("_id")
    ids = group["_id"].to_numpy()
    label = linked([np.frombuffer(k, np.int64) for k in group["keys"]])
    return pd.DataFrame({"a": ids, "b": ids[label]})


def link_similar(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar sets of ``SHINGLE``-word shingles.

    Documents link when their sets' intersection is at least 75 % of their union.  ``docs`` has
    doc_id and text; gives doc_id, n_shingles and component_id, the smallest id that links reach.

    1. Equal sets collapse into the one with the smallest id.
    2. The ``SKETCH`` smallest hashes of each set meet those of others.  A quarter shared with the
       first holder of these hashes puts two sets into one neighbourhood, where most links lie.
    3. Each neighbourhood is searched exactly.  One above ``BLOCK_SHINGLES`` shingles is cut into blocks,
       and every two blocks are searched together in a task of their own.
    4. ``remaining_links`` finds every link between different neighbourhoods, so none is lost.

    Upper and lower case of A-Z are equal; a text with fewer words than a shingle is one
    shingle; null, empty and blank texts have none and link with nothing.  Rows with equal ids are
    told apart only by text, and a null id stays null; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches, "_id long, n_shingles long, set long, sketch array<long>"), "sketches")
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("_id").isNotNull())
    unique = stored(filled.groupBy("set", "n_shingles").agg(F.min("_id").alias("_id"), F.first("sketch").alias("sketch")), "sets")
    held = unique.select("_id", F.size("sketch").alias("_size"), F.explode("sketch").alias("hash"))
    leaders = stored(held.groupBy("hash").agg(F.min("_id").alias("leader"), F.count("*").alias("_n"))
                     .where(F.col("_n") > 1).drop("_n"), "hash-leaders")
    near = (held.join(leaders, "hash").where(F.col("_id") != F.col("leader")).groupBy("_id", "leader")
            .agg(F.count("*").alias("_shared"), F.first("_size").alias("_size"))
            .where(4 * F.col("_shared") >= F.col("_size")))
    hoods = smallest_reachable(near.select(F.col("_id").alias("a"), F.col("leader").alias("b")))
    members = hoods.unionByName(hoods.select(F.col("component").alias("node"), "component").distinct())
    sized = members.join(unique.select(F.col("_id").alias("node"), "n_shingles"), "node")
    blocks = (sized.groupBy("component").agg(F.sum("n_shingles").alias("_all"))
              .select("component", F.ceil(F.col("_all") / BLOCK_SHINGLES).cast("int").alias("_blocks")))
    placed = members.join(blocks, "component").select(
        F.col("node").alias("_id"), "component", "_blocks", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int").alias("_block"))
    sets = (docs.join(placed, "_id").mapInArrow(
        _sets, "_id long, component long, _blocks int, _block int, keys binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    paired = sets.withColumn("_other", other).select(
        "_id", "keys", "component", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    links = paired.groupBy("component", "_low", "_high").applyInPandas(_links, "a long, b long")
    groups = smallest_reachable(links)
    # Within a neighbourhood all links are known, so even a large group of copies makes no more pairs.
    areas = stored(unique.join(members, F.col("_id") == F.col("node"), "left").select(
        "_id", F.coalesce("component", "_id").alias("hood")).distinct(), "neighbourhoods")
    joined = smallest_reachable(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                .unionByName(remaining_links(docs, areas)))
    found = unique.join(joined, F.col("_id") == F.col("node"), "left").select(
        "set", "n_shingles", F.coalesce("component", "_id").alias("component_id"))
    return (sketches.join(found, ["set", "n_shingles"], "left")
            .select(F.col("_id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "_id")).otherwise(F.col("_id")).alias("component_id")))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the group of similar documents that it is in."""
    return link_similar(read_table(spark, folder, "documents"))
