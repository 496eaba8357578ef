"""Counts that tell prose from junk, for many texts at once."""

from __future__ import annotations

import numpy as np

from mealgrid.llm.words import BYTE_VALUES, Texts, Words, covered, hash_spans, mixed, windows, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), range(65, 91))
MARKS = np.isin(np.arange(256), list(b"!?"))
# Bytes that start a code point; the others continue one.
LEADING = np.arange(256) & 0xC0 != 0x80
REPEAT_WIDTH = 8


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def seen_again(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more in their text, and which occurred in it before."""
    own = mixed(keys ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    many, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, before


def lines(part: Texts) -> Words:
    """All lines of the texts, the line break excluded."""
    breaks = np.flatnonzero(part.data == 10)
    # A text's first line starts with the text, and its last line ends with it.
    starts = np.concatenate([part.offsets[:-1], breaks + 1])
    ends = np.concatenate([part.offsets[1:], breaks])
    owner_start = np.concatenate([np.arange(len(part.offsets) - 1), np.searchsorted(part.offsets, breaks, "right") - 1])
    by_start, by_end = np.lexsort((starts, owner_start)), np.lexsort((ends, owner_start))
    return Words(starts[by_start], ends[by_end], np.searchsorted(owner_start[by_start], np.arange(len(part.offsets))))


def measure(part: Texts) -> tuple[dict[str, np.ndarray], Words, Words, np.ndarray]:
    """Counts for each text, its words and lines, and the words' hashes.

    n_words; word_chars: code points in words; n_symbols: characters of #*$%&|<>;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    windows of eight that occur twice or more; n_echoes: words equal to the one before;
    n_distinct: different words; n_upper: capital letters; n_marks: exclamation and
    question marks; n_lines.
    """
    found, rows = words(part), lines(part)
    hashes, owner = hash_spans(BYTE_VALUES[part.data], found.starts, found.ends), found.owner()
    leading = np.concatenate([[0], np.cumsum(LEADING[part.data], dtype=np.int64)])
    lengths = leading[found.ends] - leading[found.starts]
    at, keys = windows(hashes, found.bounds, REPEAT_WIDTH)
    repeated = covered(at[seen_again(keys, owner[at])[0]], REPEAT_WIDTH, len(hashes))
    row_hashes = hash_spans(BYTE_VALUES[part.data], rows.starts, rows.ends)
    filled = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    counts = {
        "n_words": np.diff(found.bounds),
        "word_chars": np.diff(np.concatenate([[0], np.cumsum(lengths)])[found.bounds]),
        "n_symbols": per_text(SYMBOLS[part.data], part.offsets),
        "n_dup_lines": per_text(seen_again(row_hashes, rows.owner())[1] & filled, rows.bounds),
        "n_repeat_words": per_text(repeated, found.bounds),
        "n_echoes": per_text(echo, found.bounds),
        "n_distinct": per_text(~seen_again(hashes, owner)[1], found.bounds),
        "n_upper": per_text(UPPER[part.data], part.offsets),
        "n_marks": per_text(MARKS[part.data], part.offsets),
        "n_lines": np.diff(rows.bounds),
    }
    return counts, found, rows, hashes
