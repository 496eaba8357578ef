"""Encode texts into the pieces of a SentencePiece BPE model, and back."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table

SPACE = "▁"
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text into units, finest first; a model takes the first that cuts none of its pieces.
UNITS = [re.compile(p) for p in (f"{SPACE}*[{LETTER}]+|{SPACE}*[^{LETTER}{SPACE}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+")]
CHUNK = 50_000
CACHED_UNITS = 150_000
NEVER = float("-inf")


def marked(text: str) -> str:
    """Text as pieces spell it: a mark for each space, and one before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


class Pieces:
    """A model's vocabulary, and encoding as a search for a path of weight zero.

    BPE joins the best pair of neighbours until none is left.  A row of pieces is its result
    exactly when each two neighbours, joined and encoded again, come out as they are.  So
    encoding is a path problem over (max, +): a step from piece to piece weighs 0 if the
    pair holds and minus infinity if not, and one path alone has weight 0.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2:
            raise ValueError("only BPE models are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (1, 4)}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (1, 4)}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.longest = max(map(len, self.ids))
        # Lengths of the pieces that start with the same three characters, longest first.
        starts = defaultdict(lambda: {1, 2})
        for piece in self.ids:
            if len(piece) > 2:
                starts[piece[:3]].add(len(piece))
        self.lengths = {start: sorted(sizes, reverse=True) for start, sizes in starts.items()}
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == 6 else b"" if p.type == 3
                      else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        fitting = [u.findall for u in UNITS if all(map(u.fullmatch, self.ids))]
        if not fitting:
            raise ValueError("pieces with a space mark after another character are not supported")
        self.cut = fitting[0]
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.code = lru_cache(maxsize=None)(self._code)
        self.merges = lru_cache(maxsize=None)(self._merges)
        self.holds = lru_cache(maxsize=200_000)(self._holds)

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How a piece is built alone: the score of each join, and the first and last part before it.

        The lists end with the piece itself and a score of minus infinity.  A text that joins do not
        make whole gives None.
        """
        parts, steps, firsts, lasts = list(piece), [], [], []
        scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while True:
            best = max(scores, default=NEVER)
            steps.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
            if best == NEVER:
                return (steps, firsts, lasts) if len(parts) == 1 else None
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = self.scores.get(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = self.scores.get(parts[i] + parts[i + 1], NEVER)

    def _holds(self, left: str, right: str) -> bool:
        """Whether two neighbours stay apart: no join over their border is ever the best one left."""
        after = self.merges(right)
        before = self.merges(left) if left else None
        if after is None or before is None:
            return after is not None and not left
        (left_steps, _, lasts), (right_steps, firsts, _) = before, after
        i = j = 0
        while True:
            across = self.scores.get(lasts[i] + firsts[j], NEVER)
            # Of equal scores the leftmost join comes first.
            if across > left_steps[i] and across >= right_steps[j]:
                return False
            if left_steps[i] == right_steps[j] == NEVER:
                return True
            if left_steps[i] >= right_steps[j]:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> list[str]:
        """The path of weight zero through a whole text, trying long pieces first.

        Only one path of weight zero leads to any place, so a place without a way on is left for good.
        """
        ids, holds, lengths, longest, n = self.ids, self.holds, self.lengths, self.longest, len(text)
        path, closed, at, last, reach = [], set(), 0, "", self.longest
        while at < n:
            for size in lengths.get(text[at:at + 3], (2, 1)):
                piece = text[at:at + size]
                if size <= reach and (piece in ids or size == 1) and at + size not in closed and holds(last, piece):
                    path.append(piece)
                    at, last, reach = at + len(piece), piece, longest
                    break
            else:
                closed.add(at)
                reach = len(path.pop()) - 1
                at, last = at - reach - 1, path[-1] if path else ""
        return path

    def reach(self, text: str, start: int, last: str, stop: int) -> dict[int, tuple[int, str]]:
        """Pieces on paths of weight zero after ``last``, by the place where they end: start and piece.

        Follows paths from ``start`` until they cover the character before ``stop``.
        """
        found, ids, holds, longest = {start: (start - len(last), last)}, self.ids, self.holds, self.longest
        for end in range(start + 1, min(len(text), stop + self.longest) + 1):
            for begin in range(max(start, end - longest), min(end, stop)):
                piece = text[begin:end]
                if (piece in ids or end - begin == 1) and begin in found and holds(found[begin][1], piece):
                    found[end] = (begin, piece)
                    break
        return found

    def _code(self, piece: str) -> bytes:
        """The piece's id as a 32-bit integer, or the ids of its bytes if the vocabulary lacks it."""
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def back(self, found: dict[int, tuple[int, str]], start: int, end: int) -> list[str]:
        """The pieces of the path that ends at ``end``."""
        path = []
        while end > start:
            end, piece = found[end]
            path.append(piece)
        return path[::-1]

    def unit(self, text: str) -> bytes:
        """Ids of a unit as 32-bit integers; those met lately are looked up."""
        known = self.older.get(text)
        if known is None:
            known = b"".join(map(self.code, self.search(text)))
        if len(text) <= 40:
            if len(self.units) >= CACHED_UNITS:
                self.older, self.units = self.units, {}
            self.units[text] = known
        return known

    def encode(self, text: str) -> bytes:
        """Ids of marked text that starts and ends at a unit's edge."""
        return b"".join([self.units.get(u) or self.unit(u) for u in self.cut(text)])

    # ---- chunks, cut anywhere; a state is the piece over a cut: characters before and after it
    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """All pieces that may lie over the character before ``cut``."""
        if cut == 0:
            return [(0, 0)]
        return [(a, b) for a in range(1, min(cut, self.longest) + 1) for b in range(min(self.longest - a, len(text) - cut) + 1)
                if text[cut - a:cut + b] in self.ids or a + b == 1]

    def _edges(self, text: str, left: int, right: int) -> tuple[int, int]:
        """The first and the last edge between units strictly inside a chunk, or -1."""
        inner = [m.start() for m in re.finditer(f"(?<=[^{SPACE}]){SPACE}", text[left:right])]
        inner = [left + i for i in inner if left + i >= left + self.longest]
        return (inner[0], inner[-1]) if inner else (-1, -1)

    def transfer(self, text: str, left: int, right: int) -> list[tuple[int, int, int, int]]:
        """The chunk's transfer matrix: the pairs of entering and leaving state with weight zero."""
        head, tail = self._edges(text, left, right)
        ends = lambda found: [(right - begin, end - right) for end, (begin, _) in found.items() if begin < right <= end]
        after = ends(self.reach(text, tail, "", right)) if head >= 0 else []
        out = []
        for a, b in self.states(text, left):
            found = self.reach(text, left + b, text[left - a:left + b], head if head >= 0 else right)
            leaving = (after if head in found else []) if head >= 0 else ends(found)
            out += [(a, b, c, d) for c, d in leaving]
        return out

    def trace(self, text: str, left: int, right: int, state: tuple[int, int, int, int]) -> bytes:
        """Ids of the pieces after the entering state's up to the leaving state's."""
        a, b, _, d = state
        head, tail = self._edges(text, left, right)
        start, last = left + b, text[left - a:left + b]
        ids = lambda path: b"".join(map(self.code, path))
        if head < 0:
            return ids(self.back(self.reach(text, start, last, right), start, right + d))
        first = self.back(self.reach(text, start, last, head), start, head)
        return ids(first) + self.encode(text[head:tail]) + ids(self.back(self.reach(text, tail, "", right), tail, right + d))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first."""
        return b"".join([self.bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def combine(matrices: list[list[tuple[int, int, int, int]]], end: int = 0) -> list[tuple[int, int, int, int]]:
    """The states between chunks on the one path of weight zero from a text's start to its end.

    Products of transfer matrices are associative; folding from the left keeps one row, the states
    reachable from the start.  Going back from the end picks the path.
    """
    reached = [{(0, 0)}]
    for m in matrices:
        reached.append({s[2:] for s in m if s[:2] in reached[-1]})
    at = next(s for s in reached[-1] if s[1] == end)
    path = []
    for m, before in zip(matrices[::-1], reached[-2::-1]):
        path.append(next(s for s in m if s[2:] == at and s[:2] in before))
        at = path[-1][:2]
    return path[::-1]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _ids(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) // 4 for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _batches(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), size):
            yield batch.slice(i, size)


def encode_texts(docs: DataFrame, model: bytes, keep: list[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """Every document with ``ids``, the ids of its text's pieces.

    A text above ``chunk`` characters is cut into chunks, anywhere, which are encoded in tasks of their
    own: each first yields its transfer matrix between the pieces that may lie over its cuts, the
    matrices of a text are combined, and then each chunk traces its part of the path.

    The ids are those of the model's own library.  Null and empty texts have none.  ``keep`` names
    the columns to return, by default all; one named ids is replaced; repeated rows stay.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "ids"]
    rows = docs.select(F.struct(*keep).alias("_doc"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["_doc"].dataType.simpleString()

    def whole(batches):
        pieces = _pieces(model)
        for b in _batches(batches):
            yield pa.RecordBatch.from_arrays([b.column("_doc"), _ids([pieces.encode(marked(t)) for t in b.column("text").to_pylist()])], ["_doc", "ids"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"_doc {kind}, ids array<int>")
    # Both sides of a cut see as much text as a piece can cover.
    margin = 2 * _pieces(model).longest
    start = F.col("_n") * chunk
    begin = F.greatest(start - margin, F.lit(0))
    long = (rows.where(F.length("text") > chunk)
            .withColumn("text", F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE))))
            .withColumn("_key", F.sha2(F.to_json(F.struct("_doc", "text")), 256)))
    chunks = (long.select("_key", F.length("text").alias("_length"), "text", F.explode(F.sequence(
        F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("_n"))
        .select("_key", "_n", (start - begin).alias("_left"),
                (F.least(start + chunk, F.col("_length")) - begin).alias("_right"),
                F.substring("text", begin + 1, F.lit(chunk + 2 * margin)).alias("text"))
        .dropDuplicates(["_key", "_n"]))

    def matrices(batches):
        pieces = _pieces(model)
        for b in _batches(batches):
            found = [pieces.transfer(r["text"], r["_left"], r["_right"]) for r in b.to_pylist()]
            flat = pa.array([[list(s) for s in m] for m in found], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([b.column("_key"), b.column("_n"), flat], ["_key", "_n", "_matrix"])

    def path(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_n")
        states = combine([[tuple(map(int, s)) for s in m] for m in group["_matrix"]])
        return pd.DataFrame({"_key": group["_key"], "_n": group["_n"], "_state": [list(s) for s in states]})

    def traced(batches):
        pieces = _pieces(model)
        for b in _batches(batches):
            found = [pieces.trace(r["text"], r["_left"], r["_right"], r["_state"]) for r in b.to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("_key"), b.column("_n"), _ids(found)], ["_key", "_n", "ids"])

    states = (chunks.mapInArrow(matrices, "_key string, _n int, _matrix array<array<int>>").groupBy("_key")
              .applyInPandas(path, "_key string, _n int, _state array<int>"))
    parts = chunks.join(states, ["_key", "_n"]).mapInArrow(traced, "_key string, _n int, ids array<int>")
    joined = parts.groupBy("_key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_n", "ids"))), lambda x: x["ids"])).alias("ids"))
    return short.unionByName(long.select("_key", "_doc").join(joined, "_key").drop("_key")).select("_doc.*", "ids")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Every row with ``text``, decoded from its ids; no ids give an empty text."""
    keep = [c for c in encoded.columns if c != "text"]
    rows = encoded.select(F.struct(*keep).alias("_doc"), "ids")

    def decoded(batches):
        pieces = _pieces(model)
        for b in _batches(batches):
            lists = b.column("ids")
            found = [pieces.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([b.column("_doc"), pa.array(found, pa.string())], ["_doc", "text"])

    return rows.mapInArrow(decoded, f"_doc {rows.schema['_doc'].dataType.simpleString()}, text string").select("_doc.*", "text")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default of the 32,000-piece model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and a checksum of the text that they decode to."""
    model = read_model()
    encoded = encode_texts(read_table(spark, folder, "documents"), model, keep=["doc_id"])
    return decode_texts(encoded, model).select("doc_id", F.size("ids").alias("n_ids"), "ids",
                                               F.crc32(F.encode("text", "UTF-8")).alias("decoded_crc32"))
