"""Quality rules: reject junk, and documents left empty without their site's common lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.measures import measure
from mealgrid.llm.tables import read_table, stored
from mealgrid.llm.words import LOWER_VALUES, Texts, hash_spans, texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", lines array<long>, line_words array<int>, line_ids array<long>"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LOOKUP_LINES = 1_000_000


def _line_table(part: Texts) -> tuple[dict[str, np.ndarray], list[np.ndarray], np.ndarray]:
    """Counts for each text; for each line with a word, its normalised hash, number of
    words and number in its text; and where each text's lines begin."""
    counts, found, rows, _ = measure(part)
    # A normalised line is its words in lower case, whatever lies between them.
    lower = hash_spans(LOWER_VALUES[part.data], found.starts, found.ends)
    first, last = np.searchsorted(found.starts, rows.starts), np.searchsorted(found.starts, rows.ends)
    filled = last > first
    number = np.arange(len(first)) - np.repeat(rows.bounds[:-1], np.diff(rows.bounds))
    columns = [hash_spans(lower, first[filled], last[filled]).view(np.int64), (last - first)[filled].astype(np.int32),
               number[filled]]
    return counts, columns, np.concatenate([[0], np.cumsum(filled)])[rows.bounds]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column("text")):
            counts, columns, bounds = _line_table(part)
            lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(c)) for c in columns]
            rows = batch.drop_columns(["text"]).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *[pa.array(counts[c]) for c in COUNTS], *lists],
                [*rows.schema.names, *COUNTS, "lines", "line_words", "line_ids"])


def _mark(lines: str):
    """A hash of the different lines, whatever their order."""
    return F.aggregate(F.array_distinct(lines), F.lit(0).cast("long"), lambda mark, line: mark.bitwiseXOR(F.xxhash64(line)))


def _looked_up(common: DataFrame):
    """Words and numbers of a document's lines that are in ``common`` for its host, found without moving the document."""
    known = common.select(F.xxhash64("_common_host", "_common").alias("key")).toArrow()["key"].to_numpy()

    @F.arrow_udf("_taken long, common_lines array<long>")
    def taken(keys: pa.Array, words: pa.Array, ids: pa.Array) -> pa.Array:
        bounds = keys.offsets.to_numpy() - keys.offsets[0].as_py()
        listed = np.isin(keys.flatten().to_numpy(), known)
        n_words = np.append(0, np.cumsum(np.where(listed, words.flatten().to_numpy(), 0)))[bounds]
        ends = np.append(0, np.cumsum(listed))[bounds]
        numbers = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids.flatten().filter(pa.array(listed)),
                                           mask=pa.array(np.diff(ends) == 0))
        return pa.StructArray.from_arrays([pa.array(np.diff(n_words)), numbers], ["_taken", "common_lines"])

    # Spark would run a deterministic function again, in a second worker, for each filter on its result.
    once = taken.asNondeterministic()
    return once(F.transform("lines", lambda line: F.xxhash64("_host", line)), "line_words", "line_ids")


def line_rules(docs: DataFrame, host: str = "source", keep: list[str] | None = None, max_documents: int = 20,
               min_left: float = 0.5) -> DataFrame:
    """Judge documents after taking out lines that many documents of their host share.

    A line, compared by its lower-case words, is common when over ``max_documents`` different
    documents of the host hold it.  Copies of one page are not different documents: those that
    agree in all lines which at most ``max_documents`` rows of the host hold count once.  Adds the counts n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, and

    - common_lines: numbers of the document's common lines (null: none), for ``without_lines``;
    - base_failed: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent of the words in
      repeated windows of eight;
    - kept: not base_failed, and without its common lines the document still has the share
      ``min_left`` of its words.

    ``keep`` names the columns to return, by default all.  Null and empty texts have no
    words and fail; a null host is a host; repeated rows are judged alike; an empty table
    gives an empty one; columns named like a result column are replaced.
    """
    own = {*COUNTS, "common_lines", "base_failed", "kept"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in own]
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), "text", F.col(host).alias("_host"),
                           F.struct(*keep).alias("_doc"))
    head = f"_row long, _host {docs.schema[host].dataType.simpleString()}, _doc {numbered.schema['_doc'].dataType.simpleString()}, "
    profiles = stored(numbered.mapInArrow(_profiles, head + SCHEMA), "line-profiles")
    often = stored(profiles.select("_host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("_host", "line").count()
                   .where(F.col("count") > max_documents).select(F.col("_host").alias("_often_host"), F.col("line").alias("_often")), "frequent-lines")
    each = profiles.select("_row", "_host", _mark("lines").alias("_all"), F.explode(F.arrays_zip("lines", "line_words", "line_ids")).alias("_line"))
    held = stored(each.join(often, (F.col("_line.lines") == F.col("_often")) & F.col("_host").eqNullSafe(F.col("_often_host")))
                  .groupBy("_row", "_host", "_all").agg(F.collect_list("_line").alias("_lines")), "frequent-lines-held")
    shared = _mark("_lines.lines")
    # What a page has besides frequent lines tells it from others; one without more is known by all its lines.
    page = F.when(shared == F.col("_all"), shared).otherwise(shared.bitwiseXOR(F.col("_all")))
    found = held.select("_row", "_host", page.alias("_page"), F.explode("_lines").alias("_line"))
    common = stored(found.select("_host", F.col("_line.lines").alias("line"), "_page").distinct().groupBy("_host", "line").count()
                    .where(F.col("count") > max_documents)
                    .select(F.col("_host").alias("_common_host"), F.col("line").alias("_common")), "common-lines")
    # A join would shuffle whole texts; that is left to tables with more common lines than a task can hold.
    if common.count() <= LOOKUP_LINES:
        judged = profiles.withColumn("_own", _looked_up(common)).select("*", "_own.*")
    else:
        taken = stored(found.join(common, (F.col("_line.lines") == F.col("_common")) & F.col("_host").eqNullSafe(F.col("_common_host")))
                       .groupBy("_row").agg(F.sum("_line.line_words").alias("_taken"),
                                            F.collect_list("_line.line_ids").alias("common_lines")), "lines-taken")
        judged = profiles.join(taken, "_row", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce(F.col("_taken"), F.lit(0))
    return judged.select("_doc.*", *COUNTS, "common_lines", failed.alias("base_failed"),
                         (~failed & (left >= min_left * F.col("n_words"))).alias("kept"))


def without_lines(text: str = "text", numbers: str = "common_lines"):
    """The text without the lines of these numbers."""
    left = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(numbers, i.cast("long")))
    return F.when(F.col(numbers).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = line_rules(read_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *COUNTS, "base_failed", "kept",
                         F.coalesce(F.size("common_lines"), F.lit(0)).alias("n_common_lines"))
