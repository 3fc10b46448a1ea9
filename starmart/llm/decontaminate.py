"""Finding benchmark items in training documents, edited copies included.

Seeds of five words that occur in a benchmark item, in a row or with one word
skipped, are looked up in every document.  Around them, Smith-Waterman alignment compares the passage
with the item word by word, so a copy with words changed, added or left out
still scores high.  A passage is left unaligned only if it shares too few words
with the item to reach the least score in any order, as with most stock
phrases; how many documents hold it does not matter.  Only for items too short
to hold a seed does rarity decide: a word or phrase that stands in many
documents is no sign of a copy.

The benchmark's runs are sent to every task, in blocks of bounded size; each
block reads the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.listed import select_listed
from starmart.llm.text import map_texts, mix, pieces, shingles, slice_hashes, utf8, words
from starmart.sources.store import ensure_checkpoint_dir

SEED_WORDS = 5
LEAST_SCORE = 0.5
BLOCK_ITEMS = 50_000
COMMON_SHARE, COMMON_LEAST = 1e-4, 10
_MATCH, _MISMATCH, _GAP = 2, -1, -1


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per lower-cased word, and the index of each text's first word."""
    data, offsets = utf8(pc.utf8_lower(texts))
    start, end, first = words(data, offsets)
    return slice_hashes(data, start, end), first


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score and last matched column of ``item`` against each row of ``passages``.

    The score is a share of the score of a full copy.  Row by row, all passages
    are aligned at once; a gap along a row is a running maximum.
    """
    count, width = passages.shape
    slope = -_GAP * np.arange(width + 1, dtype=np.int32)
    above = np.zeros((count, width + 1), np.int32)
    best, where = np.zeros(count, np.int32), np.zeros(count, np.int64)
    for word in item:
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word, _MATCH, _MISMATCH), above[:, 1:] + _GAP)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        top = here.max(1)
        better = top > best
        where[better] = here[better].argmax(1)
        best = np.maximum(best, top)
        above = here
    return best / (_MATCH * max(1, len(item))), where


def most_score(item: np.ndarray, passage: np.ndarray) -> float:
    """A score that no alignment of ``item`` and ``passage`` exceeds: the share of the item's words that can be matched."""
    return min(np.isin(item, passage).sum(), np.isin(passage, item).sum()) / max(1, len(item))


def find_seeds(codes: np.ndarray, first: np.ndarray, runs: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first word and hash of every seed: runs of the given numbers of words, and four words with a sixth.

    The gap lets a seed step over a changed word, so a copy with every fifth word changed still has some.
    """
    found = [shingles(codes, first, n) for n in runs]
    owner, begin, value = shingles(codes, first, SEED_WORDS - 1)
    whole = begin + SEED_WORDS < first[owner + 1]
    found.append((owner[whole], begin[whole], mix(value[whole] ^ codes[begin[whole] + SEED_WORDS])))
    return tuple(np.concatenate(side) for side in zip(*found))


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    least_score: float = LEAST_SCORE,
    block_items: int = BLOCK_ITEMS,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """Document passages that copy a benchmark item.

    Returns one row per ``doc_id`` and ``item_id``: ``score`` (1 for a full copy, at least
    ``least_score``) and ``last_word``, the number of words in the document up to the
    passage's end.  Letter case and white space make no difference.

    An item of fewer than five words is found wherever all its words stand in a row,
    unless that happens in more than ``common_share`` of all documents and in more than ten: then it is
    ordinary language, which says nothing about the benchmark.  Empty and NULL texts match nothing; repeated rows
    count once.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select("item_id", "text").dropna().distinct()
    blocks = max(1, -(-items.count() // block_items))
    found = None
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        part = _search(docs, sorted(block.collect()), least_score, docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    short = items.where(F.size(F.split(F.trim("text"), r"\s+")) < SEED_WORDS).select("item_id")
    if short.isEmpty():
        return found
    found = found.checkpoint()
    most = max(COMMON_LEAST, common_share * docs.count())
    common = found.join(short, "item_id", "left_semi").groupBy("item_id").count().where(F.col("count") > most)
    return found.join(common, "item_id", "left_anti").select(found.columns)


def _search(docs: DataFrame, items: list, least_score: float, doc_kind: str, item_kind: str) -> DataFrame:
    codes, first = word_codes(pa.array([r["text"] for r in items], pa.string()))
    lengths = np.diff(first)
    runs = sorted({SEED_WORDS} | {int(n) for n in lengths if 0 < n < SEED_WORDS})  # an item shorter than a seed is one run of its own length
    owner, at, seed = find_seeds(codes, first, [SEED_WORDS])
    order = np.argsort(seed, kind="stable")
    ids, texts = [r["item_id"] for r in items], [codes[a:b] for a, b in zip(first, first[1:])]
    known = docs.sparkSession.sparkContext.broadcast((seed[order], owner[order], (at - first[owner])[order], lengths, ids, texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, item, place, lengths, ids, texts = known.value
        maybe = np.zeros(1 << 20, bool)
        maybe[(seeds >> np.uint64(44)).astype(np.int64)] = True
        for piece in pieces(batches, "text"):
            codes, first = word_codes(piece.column("text"))
            text, begin, value = find_seeds(codes, first, runs)
            some = np.flatnonzero(maybe[(value >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(seeds, value[some], side) for side in ("left", "right"))
            count = high - low
            hit = np.repeat(some, count)
            match = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            # hits of one item that lie on nearby diagonals belong to one passage
            owner, diagonal = item[match], begin[hit] - place[match]
            order = np.lexsort((diagonal, owner, text[hit]))
            hit, match, owner, diagonal = hit[order], match[order], owner[order], diagonal[order]
            slack = lengths[owner] // 2 + 2
            new = np.ones(len(hit), bool)
            new[1:] = (text[hit][1:] != text[hit][:-1]) | (owner[1:] != owner[:-1]) | (np.diff(diagonal) > slack[1:])
            start = np.flatnonzero(new)
            stop = np.r_[start[1:], len(hit)]
            found, passages = [], []
            for a, b in zip(start.tolist(), stop.tolist()):
                doc, own, extra = int(text[hit[a]]), int(owner[a]), int(slack[a])
                left = max(int(first[doc]), int(diagonal[a]) - extra)
                right = min(int(first[doc + 1]), int(diagonal[b - 1]) + int(lengths[own]) + extra)
                if most_score(texts[own], codes[left:right]) >= least_score:
                    found.append((doc, own, left - int(first[doc])))
                    passages.append(codes[left:right])
            score, last = align_passages(texts, [own for _, own, _ in found], passages)
            columns = [
                piece.column("doc_id").take(pa.array([doc for doc, _, _ in found], pa.int64())),
                pa.array([ids[own] for _, own, _ in found]).cast(id_type),
                pa.array(score),
                pa.array(last + np.array([before for *_, before in found], np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "last_word"])

    id_type = pa.array(ids).type if ids else pa.int64()
    scored = map_texts(docs.select("doc_id", "text"), search, f"doc_id {doc_kind}, item_id {item_kind}, score double, last_word long")
    best = scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.last_word")


def align_passages(texts: list[np.ndarray], owners: list[int], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Score and last matched word of each passage against its item; equal passages of one item are aligned once."""
    pairs: dict[tuple[int, bytes], int] = {}
    which = np.array([pairs.setdefault((own, p.tobytes()), len(pairs)) for own, p in zip(owners, passages)], np.int64)
    distinct = [np.frombuffer(p, np.uint64) for _, p in pairs]
    owner = np.array([own for own, _ in pairs], np.int64)
    score, last = np.zeros(len(pairs)), np.zeros(len(pairs), np.int64)
    for k in np.unique(owner):
        own = np.flatnonzero(owner == k)
        own = own[np.argsort([len(distinct[i]) for i in own], kind="stable")]
        for some in np.array_split(own, -(-len(own) // 64)):
            grid = np.zeros((len(some), max(len(distinct[i]) for i in some)), np.uint64)
            for row, i in zip(grid, some):
                row[: len(distinct[i])] = distinct[i]
            score[some], last[some] = align(texts[k], grid)
    return score[which], last[which]


def remove_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark; rows without an id stay."""
    return select_listed(docs, passages, listed=False)
