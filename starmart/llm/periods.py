"""Passages that repeat themselves: stretches of words with a period, found as maximal pairs.

A stretch of words with period q, such as a line pasted ten times in a row,
matches itself q words further on.  That match is a maximal pair: two places
whose words agree for some length, with different words before and after.
Conversely, a maximal pair that is long for its distance is such a stretch,
whole and with both ends in place, so nothing is extended afterwards.

The pairs come from the tree of common prefixes of a text's suffixes.  Suffixes
are sorted by rank doubling, and the lengths that neighbours share (LCP) give
the tree's intervals from the longest prefix up.  Each interval holds its
places in text order with the class of the word to their left; when two
intervals join, places of different classes that stand next to each other
form the maximal pairs.  Only texts that repeat a run of words are sorted, and
only intervals deep enough to hold a stretch are built.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.text import map_texts, pieces, shingles, slice_hashes, utf8, words

LEAST_WORDS = 24
LEAST_TIMES = 3


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order of their words, and the words that each shares with the one before it.

    ``codes`` are whole numbers that stand for words.  Ranks of runs of 1, 2, 4, ... words are kept, as they
    give the shared lengths without comparing words again.
    """
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max(initial=0) < n - 1:
        last, step = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = last[step:] + 1
        ranks.append(np.unique(last * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + (1 << level) <= n)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for moved in (a, b, shared):
            moved[same] += 1 << level
    return order, np.r_[0, shared][:n]


def maximal_pairs(places: list[int], shared: list[int], left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(first place, second place, common length)`` of neighbours in one interval of the tree.

    ``shared[k]`` is the common length of suffixes k - 1 and k.  Intervals close
    from the deepest up.  The smaller of two joining intervals is sorted into
    the larger, so a place moves no more often than the logarithm of their number.
    """
    stack: list[tuple[int, list[int]]] = []  # common length with the interval before, and places in text order
    for k in range(len(places) + 1):
        depth = shared[k] if 0 < k < len(places) else 0
        while len(stack) > 1 and stack[-1][0] > depth:
            length, few = stack.pop()
            before, many = stack.pop()
            if len(few) > len(many):
                few, many = many, few
            for place in few:
                at = bisect_left(many, place)
                for other in many[max(0, at - 1) : at + 1]:
                    if left[place] != left[other]:
                        yield min(place, other), max(place, other), length
            for place in few:
                insort(many, place)
            stack.append((before, many))
        if k < len(places):
            stack.append((depth, [places[k]]))


def find_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """Every stretch ``(start, length, period)`` of ``codes`` with its smallest period, in order of start, then period.

    A stretch has at least ``least_words`` words and ``least_times`` periods, and no neighbouring word continues it.
    """
    order, shared = sort_suffixes(codes)
    left = np.r_[-1, np.unique(codes, return_inverse=True)[1]]  # the word before each place
    deep = _least_match(least_words, least_times)
    cuts = np.flatnonzero(shared < deep)
    found: dict[tuple[int, int], int] = {}
    classes = left[order]
    lowest, highest = (f.reduceat(classes, cuts) for f in (np.minimum, np.maximum))
    ends = np.r_[cuts[1:], len(order)]
    for k in np.flatnonzero(lowest != highest):  # places that all follow the same word make no maximal pair
        begin, end = cuts[k], ends[k]
        for first, second, length in maximal_pairs(order[begin:end].tolist(), shared[begin:end].tolist(), left):
            period = second - first
            if length + period >= max(least_words, least_times * period):
                stretch = (first, length + period)
                found[stretch] = min(period, found.get(stretch, period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _least_match(least_words: int, least_times: int) -> int:
    """The shortest match of a stretch with itself one period on."""
    return min(max(least_words, least_times * q) - q for q in range(1, least_words + 1))


def _repeating(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The texts in which some run of ``length`` words occurs twice."""
    owner, _, value = shingles(hashes, first, length)
    value = value ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.sort(value)
    again = order[1:][order[1:] == order[:-1]]
    return np.unique(owner[np.isin(value, again)]) if len(again) else np.zeros(0, np.int64)


def periodic_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES
) -> DataFrame:
    """Self-repeating passages of every text, and the text with each of them cut down to one period.

    Returns ``doc_id``, ``runs``, an array of ``start``, ``length`` and ``period`` in words, numbered from 0, and ``collapsed``:
    the remaining words joined by single spaces.  A word goes if any run holds
    it after that run's first period.  Words are what stands between white space.

    NULL and empty texts have no runs and an empty ``collapsed``.  Repeated rows
    and rows without an id are each given their own result; an empty table stays
    empty.  Further columns are left out.
    """
    kind = docs.schema[doc_id].dataType
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in run.names]))
    deep = _least_match(least_words, least_times)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = utf8(piece.column("text"))
            start, end, first = words(data, offsets)
            hashes = slice_hashes(data, start, end)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(piece.num_rows)]
            raw = data.tobytes()
            kept = [b" ".join(raw[a:b].split()) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            for k in _repeating(hashes, first, deep).tolist():
                own = slice(first[k], first[k + 1])
                runs[k] = find_runs(hashes[own], least_words, least_times)
                if runs[k]:
                    change = np.zeros(first[k + 1] - first[k] + 1, np.int64)
                    for begin, length, period in runs[k]:
                        change[begin + period] += 1
                        change[begin + length] -= 1
                    keep = np.cumsum(change[:-1]) == 0
                    kept[k] = b" ".join([w for w, stays in zip(kept[k].split(b" "), keep.tolist()) if stays])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([[dict(zip(run.names, r)) for r in rs] for rs in runs], runs_type), pa.array(kept, pa.binary()).cast(pa.string())],
                schema.names,
            )

    return map_texts(docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text")), search, schema)
