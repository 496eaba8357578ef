"""The phrase miner against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from mealgrid.llm.collocations import collocations

SCHEMA = "text string, lang string, n string, phrase string"
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, least, top, inside=80):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= inside * count[p[i:j]]}
        ranked = []
        for phrase, a in common.items():
            if phrase not in covered:
                parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(parts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def texts():
    """Made-up prose of few words, with copies, a passage that repeats itself, odd spaces and words."""
    rng = random.Random(5)
    vocabulary = ["new", "York", "a\x01b", "é", "of", "THE", "\u00a0", "x" * 300, "don't", "ß"]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, [5, 5, 1, 3, 9, 9, 1, 1, 2, 2], k=rng.randint(0, 200))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"]), "1", "x"))
    rows += [("the cat sat on the mat " * 40, "en", None, None)] * 3 + [("ab " * 5000, "fr", None, None)]
    return rows + [(None, "en", None, None), ("", "de", None, None), (" \t.\n!", None, None, None), ("one", "it", None, None)]


def test_phrases_match_a_full_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((5, 2000), (30, 7)):
        got = collocations(docs, least, top)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, least, top)


def test_no_rows(spark):
    empty = collocations(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and not empty.collect()
