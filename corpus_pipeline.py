"""From raw documents to a mixed, encoded training corpus, in five stages.

Each stage is a function of (spark, docs, folder) over the documents that the stage before it
kept; ``run`` writes what each returns to the shared folder and starts the next from there.
A stage's result must be written before the next stage starts, as that one first deletes the
intermediate tables of the stage before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.credentials import find_credentials, redacted
from mealgrid.llm.line_rules import line_rules, without_lines
from mealgrid.llm.mixing import cyclic_weights, mix_sources, word_count
from mealgrid.llm.pieces import encode_texts, read_model
from mealgrid.llm.similar import link_similar
from mealgrid.llm.tables import discard, read_table, stored, written


# Python workers get rows in batches; by number alone, a batch of long texts could fill an executor.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

_leftovers: list[str] = []


def stage(work: Callable) -> Callable:
    """Delete what the stage before left behind, unless ``docs`` is still read from it."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set(*BATCH_BYTES)
        used = docs.inputFiles()
        if not any(path in file for path in _leftovers for file in used):
            discard(spark, _leftovers)
        before = written()
        result = work(spark, docs, folder)
        _leftovers[:] = [path for path in written() if path not in before]
        return result
    return run_stage


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """The given columns with a new text, its length in n_chars kept right."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(columns)


@stage
def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and depleted documents; take lines common to their host out of the others."""
    return _with_text(line_rules(docs).where("kept"), without_lines(), docs.columns)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones; rows of one id stay together."""
    copies = link_similar(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


@stage
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in every text."""
    return _with_text(find_credentials(docs), redacted(F.col("text"), F.col("spans")), docs.columns)


@stage
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of all words."""
    mixed = mix_sources(docs.withColumn("_size", word_count()), cyclic_weights(docs), size="_size")
    return (mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
            .select(docs.columns))


@stage
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text, with the other columns of its document."""
    return encode_texts(docs, read_model(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, work in STAGES:
        docs = stored(work(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
