"""The corpus pipeline on small made-up documents."""

import os
import random
from urllib.parse import urlparse

import pytest

import corpus_pipeline as pipeline
from mealgrid.llm.tables import stored, written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string"


def documents():
    """Made-up prose with copies, an invented password, junk, nulls and repeated rows."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(60, 300))) for i in range(40)}
    texts |= {100: texts[0], 101: texts[1] + " more", 102: texts[2].replace(" ", "  ")}
    texts[3] += " password: hunter2hunter2 " + texts[4][:50]
    texts |= {200: None, 201: "", 202: "too short", 203: "spam " * 400}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), None) for i, t in texts.items()]
    return rows + [rows[5], rows[5]]


def folder_of(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model to encode with")
def test_all_stages(spark, tmp_path):
    folder = folder_of(spark, tmp_path, documents())
    before = set(written())
    out = pipeline.run(spark, folder)
    assert set(SCHEMA.replace(",", "").split()[::2]) - {"text"} <= set(out.columns)
    ids = {r.doc_id for r in out.collect()}
    assert ids and ids <= set(range(40))
    # Beside what stages returned, only the last one's own tables are left.
    left = [os.path.basename(p) for p in written() if p not in before]
    assert len([p for p in left if p.startswith("stage-")]) == len(pipeline.STAGES)
    assert not [p for p in left if p.startswith(("line-", "sketches-", "near-copies-", "mix-"))]


def test_stages_keep_clean_documents(spark, tmp_path):
    docs = spark.read.parquet(f"{folder_of(spark, tmp_path, documents())}/documents.parquet")
    for name, work in pipeline.STAGES[:4]:
        target = f"{tmp_path}/{name.replace(' ', '-')}"
        kept = work(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(target)
        docs = spark.read.parquet(target)
        rows = docs.collect()
        ids = {r.doc_id for r in rows}
        if name == "quality rules":
            assert not ids & {200, 201, 202, 203} and set(range(40)) | {100, 101, 102} == ids
        if name == "near copies":
            assert ids == set(range(40))
        if name == "secrets":
            assert ids == set(range(40)) and not any("hunter2" in r.text for r in rows)


def test_no_documents(spark, tmp_path):
    docs = spark.read.parquet(f"{folder_of(spark, tmp_path, documents()[:1])}/documents.parquet").limit(0)
    for name, work in pipeline.STAGES[:4]:
        docs = work(spark, docs, str(tmp_path))
        assert docs.count() == 0, name


def test_intermediate_texts_take_less_disk(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA).coalesce(1)
    docs.write.parquet(f"{tmp_path}/plain")
    kept = stored(docs, "texts")
    size = lambda df: sum(os.path.getsize(urlparse(f).path) for f in df.inputFiles())
    assert size(kept) < 0.8 * size(spark.read.parquet(f"{tmp_path}/plain"))
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
