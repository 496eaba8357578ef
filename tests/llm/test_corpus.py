"""Corpus operators against plain restatements, on small tables with odd rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealgrid.llm import credentials, line_rules, mixing, neighbours, pieces, quality, repeats, sharding, similar, tables, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, score string"


def rows():
    """Made-up texts: prose, edited copies, a shared passage, blanks, nulls and repeated rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, out = prose(60), []
    for i in range(30):
        words = prose(rng.randint(0, 160))
        if i % 3 == 0:
            words[10:10] = passage
        if i % 5 == 1:
            words = out[-1][1].split()
            words[len(words) // 2:len(words) // 2 + 1] = ["edited"]
        out.append((i, " ".join(words) + "\n" * (i % 2), f"s{i % 3}", "x", "y"))
    paragraph = prose(100) + passage + prose(100)
    out.append((46, " ".join(paragraph + paragraph), "s1", None, None))
    return out + [(40, None, "s0", None, None), (41, "", None, None, None), (42, " \n\t", "s1", None, None), (43, "one", "s1", None, None),
                  (44, out[0][1], "s2", None, None), (44, out[0][1], "s2", None, None), (45, "ab " * 3000, "s2", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_mix_reaches_targets(spark, docs):
    sized = docs.withColumn("size", mixing.word_count())
    got = mixing.mix_sources(sized, mixing.cyclic_weights(sized)).collect()
    assert len(got) == len(rows()) and all(0 <= r.repeats <= 3 for r in got)
    total = sum(r.size for r in got)
    assert abs(sum({r.source: r.target for r in got}.values()) - total) < 1e-6 * total
    assert all(r.target <= 3 * r.source_size for r in got)
    empty = sized.where("false")
    assert mixing.mix_sources(empty, mixing.cyclic_weights(empty)).count() == 0


def test_shards_are_even_and_gapless(spark, docs):
    got = sharding.shard_rows(docs, 5, ["doc_id", "text"]).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(docs.where("false"), 5, ["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1001])
def test_permutation_is_one_to_one(spark, n):
    got = spark.range(n).select(sharding.permuted(F.col("id"), n, 5).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(n))


def test_weak_findings_need_a_complement(spark):
    # Invented credentials.
    texts = ["é token = abcdefgh12 x", "login: someone", "login: someone and password=hunter2hunter2", "AKIA" + "A" * 12, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_credentials(df).collect()}
    assert got == {0: [("assign", 2, 20)], 1: [], 2: [("identity", 0, 14), ("assign", 19, 42)], 3: [("access", 0, 16)], 4: [], 5: []}


def test_line_rules_find_common_lines(spark):
    common = "this line stands on every page of the site and says nothing about any of them at all"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    texts = [f"{common}\n{own(i)}\n{own(i + 100)}" for i in range(30)] + [f"{common}\n{common} so there\nshort {i}" for i in range(3)] + [None, ""]
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.line_rules(df).collect()}
    assert all(got[i].kept and got[i].common_lines == [0] for i in range(30))
    assert got[33].n_words == 0 and got[33].base_failed and not got[34].kept


def test_line_rules_count_pages_with_many_common_lines(spark):
    """Twenty template lines are common on a hundred pages; lines of thirty copies of one page are not."""
    template = [f"template line {k} of this site" for k in range(20)]
    texts = ["\n".join([*template, f"page {i} says something of its own"]) for i in range(100)]
    texts += ["\n".join(f"copied line {k} tells a story" for k in range(10))] * 30
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.line_rules(df).collect()}
    assert all(sorted(got[i].common_lines) == list(range(20)) and not got[i].kept for i in range(100))
    assert all(got[i].common_lines is None and got[i].kept for i in range(100, 130))


def test_line_rules_find_common_lines_without_moving_texts(spark, monkeypatch):
    """Common lines are looked up where a text lies; a join, for very many of them, finds the same."""
    texts = [f"menu of the site\n{' '.join(f'w{i}x{k}' for k in range(25))}\n\nMenu  of the site" for i in range(30)]
    made_up = [(i, t, host) for host in ("h", None, "") for i, t in enumerate([*texts[:30 if host != "" else 9], None, "", "\n"])]
    df = spark.createDataFrame(made_up, "doc_id long, text string, source string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        looked_up = line_rules.line_rules(df)
        assert "Exchange" not in looked_up._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(line_rules, "LOOKUP_LINES", 0)
        joined = line_rules.line_rules(df)
        in_order = lambda found: sorted(map(str, found.withColumn("common_lines", F.sort_array("common_lines")).collect()))
        assert in_order(looked_up) == in_order(joined)
        assert {(r.source, str(r.common_lines)) for r in looked_up.where("kept").collect()} == {
            ("h", "[0, 3]"), (None, "[0, 3]"), ("", "None")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_repeats_match_brute_force(docs):
    first, expected = {}, []
    texts = sorted({(i, t or "") for i, t, *_ in rows()})
    for i, t in texts:
        w = WORD.findall(t)
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p:p + 50]), i)
    for i, t, *_ in rows():
        w = WORD.findall(t or "")
        gone = {q for p in range(len(w) - 49) if first[tuple(w[p:p + 50])] < i for q in range(p, p + 50)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(docs, keep=["doc_id"]).collect()]
    assert sorted(got) == sorted(expected)


def test_links_match_brute_force(docs):
    sets = {}
    for i, t, *_ in rows():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    reach = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    reach[i] = min(reach[i], reach[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs).collect()}
    assert got == {i: (len(s), reach[i]) for i, s in sets.items()}


def test_links_between_texts_made_of_shared_passages(spark):
    """Near copies link although each of their passages also stands in a document of its own."""
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    texts, expected = [], {}
    for _ in range(20):
        passages = [prose(40) for _ in range(8)]
        for p in passages:
            expected[len(texts)] = len(texts)
            texts.append(f"{prose(200)} {p}")
        expected[len(texts)] = expected[len(texts) + 1] = len(texts)
        texts += [" ".join([*passages, prose(10)]), " ".join([*passages, prose(10)])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.link_similar(df).collect()} == expected


@pytest.mark.parametrize("chunk", [100, 50_000])
def test_pieces_match_the_library(docs, chunk):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.read_model(path)
    encoded = pieces.encode_texts(docs, model, keep=["doc_id"], chunk=chunk)
    texts = {i: t or "" for i, t, *_ in rows()}
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in encoded.collect())
    assert all(r.text == texts[r.doc_id] for r in pieces.decode_texts(encoded, model).collect())


def test_nearest_finds_most_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    x[7] = x[3]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 30 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    hits = sum(r.score >= np.sort(near[r.query_id])[-5] - 1e-9 for r in got)
    assert len(got) == 50 and hits >= 45


def test_nearest_in_a_large_group_of_near_equal_vectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=64) + 0.1 * rng.normal(size=(4000, 64))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit[::100] @ unit.T
    near[np.arange(40), np.arange(0, 4000, 100)] = -2
    hits = sum(r.score >= np.sort(near[r.query_id // 100])[-5] - 1e-12 for r in got)
    assert len(got) == 200 and hits >= 180, hits


def test_classifiers_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scored, label, least in ((quality.score_documents, "quality", 0.97), (toxicity.score_documents, "toxic", 0.93)):
        held = scored(spark, folder).where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxic_documents_are_found(spark, data_dir):
    """Calling nothing toxic would be right for most documents, so look at the toxic ones."""
    folder = os.path.join(data_dir, "sf0.1")
    held = toxicity.score_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = [(r.predicted, r.toxic) for r in held.select("predicted", "toxic").collect()]
    found = rows.count((1, 1))
    assert found >= 0.6 * sum(t for _, t in rows) and found >= 0.7 * sum(p for p, _ in rows)


def test_sample_does_not_grow_with_partitions(spark):
    for parts in (2, 40):
        df = spark.range(0, 20_000, 1, parts)
        assert 800 < tables.sampled(df, "id", 1000).count() < 1200
    assert tables.sampled(df, "id", 20_000).count() == 20_000


def test_far_vectors_get_all_their_neighbours(spark):
    """Two vectors far from all others form an island of the graph; vectors of other lengths don't count."""
    rng = np.random.default_rng(4)
    near = rng.normal(size=(3000, 16)) + 8
    far = -near[:2] - 3
    data = [(i + 1, v.tolist()) for i, v in enumerate(near)] + [(0, far[0].tolist()), (5000, far[1].tolist()), (5001, [1.0] * 15)]
    got = neighbours.nearest(spark.createDataFrame(data, "vec_id long, embedding array<float>"), F.col("vec_id").isin(0, 7, 5001)).collect()
    assert sorted((r.query_id, r.rank) for r in got) == [(q, k) for q in (0, 7) for k in range(1, 6)]
    assert next(r.vec_id for r in got if (r.query_id, r.rank) == (0, 1)) == 5000
