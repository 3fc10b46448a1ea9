"""Toxicity from the nearest labelled examples, with the examples as evidence.

Texts are compared by TF-IDF cosine over all terms of the examples: whole words
and their first bytes, which catch inflected forms.  A term weighs more the
better it tells toxic from clean examples, so a few telling words are not
drowned by the rest of a long text; no term is left out, so rare words find the
few examples that have them.

The nearest examples are found exactly by an inverted index in blocks: the largest weight of each
term in a block bounds the cosines within, and blocks that cannot hold one of the
nearest are skipped.  The examples' votes count by closeness and by how many
labelled documents each stands for, which makes the score the share of toxic
documents among texts like this one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.fingerprints import sketch
from starmart.llm.folds import held_out
from starmart.llm.text import map_texts, mix, pieces, slice_hashes, utf8, words
from starmart.sources.store import ensure_checkpoint_dir

EXAMPLES = 3000
MOST_TERMS = 8_000_000
LEAST_STRENGTH = 4.5
MOST_WORTH = 25
NEAREST = 15
CUT = 0.3
PREFIXES = (4, 5, 6, 1 << 20)
BLOCK = 32
_COMMON = 0.05
_FIRST = 8
_SKETCH = 128
_PLAIN = np.zeros(256, np.uint8)
_PLAIN[:] = np.arange(256)
_PLAIN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 0x20


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word's beginnings of 4, 5 and 6 bytes and of the word itself, in lower case."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = _PLAIN[data]
    start, end, first = words(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    found = []
    for k, size in enumerate(PREFIXES):
        use = end - start > size if size < 1 << 20 else np.ones(len(start), bool)
        hashes = slice_hashes(data, start[use], np.minimum(end[use], start[use] + size))
        found.append((owner[use], hashes + np.uint64(k)))
    return tuple(np.concatenate(side) for side in zip(*found))


class Vocabulary:
    """Sorted distinct term hashes, found by their first bits, which tell a hash's place to within a few."""

    def __init__(self, hashes: np.ndarray):
        self.size, self.hashes = len(hashes), np.r_[hashes, np.uint64(0)]
        self.shift = np.uint64(64 - max(1, self.size.bit_length() + 1))
        firsts = np.arange(1 << int(64 - self.shift), dtype=np.uint64) << self.shift
        self.begin = np.r_[np.searchsorted(hashes, firsts), self.size]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each term, and whether it is there at all."""
        group = (terms >> self.shift).astype(np.int64)
        at, end = self.begin[group], self.begin[group + 1]
        found = (self.hashes[at] == terms) & (at < end)
        left = np.flatnonzero(~found & (at + 1 < end))
        while len(left):
            at[left] += 1
            found[left] = self.hashes[at[left]] == terms[left]
            left = left[~found[left] & (at[left] + 1 < end[left])]
        return at, found


def count_terms(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's terms as places in the ``vocabulary``, how often it has them, and the n + 1 offsets of the texts."""
    text, term = terms(texts)
    size = max(1, vocabulary.size)
    at, hit = vocabulary.find(term)
    pair, count = np.unique(text[hit] * size + at[hit], return_counts=True)
    return pair % size, count, np.searchsorted(pair, np.arange(len(texts) + 1) * size)


def term_worth(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, copies: np.ndarray, vocabulary: int) -> np.ndarray:
    """How much each term counts beside its rarity; 1 for one that does not tell the labels apart.

    Example ``row`` has ``term``.  The worth grows with the square of the z-score between the
    term's shares of toxic and of clean examples, up to a limit that is higher for
    terms that surely mark toxic ones.  Of examples with equal ``copies``, one speaks for all.
    """
    speaks = np.zeros(len(toxic), bool)
    speaks[np.unique(np.stack([toxic, copies]), axis=1, return_index=True)[1]] = True
    n1, n0 = (speaks & toxic).sum(), (speaks & ~toxic).sum()
    bad = np.bincount(term[(speaks & toxic)[row]], minlength=vocabulary) / n1
    good = np.bincount(term[(speaks & ~toxic)[row]], minlength=vocabulary) / n0
    pooled = (bad * n1 + good * n0) / (n1 + n0)
    strength = (bad - good) / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / n1 + 1 / n0))
    telling = (strength >= LEAST_STRENGTH) & (good < 0.1 * bad)
    return 1 + np.minimum(strength**2, MOST_WORTH) * np.where(telling, 4, 1)


def alike_together(row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, block: int) -> np.ndarray:
    """An order of the rows in which each ``block`` of them has similar terms.

    Rows are projected to a few dimensions, which keeps their cosines roughly, and halved
    again and again across the direction in which they differ most.
    """
    at = mix(term.astype(np.uint64) + np.uint64(1))
    sign = np.where(at >> np.uint64(63), weight, -weight)
    flat = np.bincount(row.astype(np.int64) * _SKETCH + (at % np.uint64(_SKETCH)).astype(np.int64), sign, rows * _SKETCH).reshape(rows, _SKETCH)
    parts, done = [np.arange(rows)], []
    while parts:
        part = parts.pop()
        if len(part) <= block:
            done.append(part)
            continue
        x = flat[part] - flat[part].mean(axis=0)
        part = part[np.argsort(x @ np.linalg.eigh(x.T @ x)[1][:, -1], kind="stable")]
        half = -(-len(part) // (2 * block)) * block
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


class ExampleIndex:
    """Labelled examples by term, in blocks of similar ones.

    Terms that few examples have are looked up in plain lists.  The lists of all other terms are cut
    into blocks of examples, and each block knows the largest weight of every term.  These
    bound the cosines within the block, so a search opens the blocks with the
    highest bounds first, and then only those that can still hold one of the nearest.
    """

    def __init__(self, rows: Iterable[tuple[int, int, float, dict[int, float]]], vocabulary: int, block: int = BLOCK):
        """``rows``: id, label, documents it stands for, unit-length term weights."""
        about, term, weight = [], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for *known, weights in rows:
            about.append(known)
            term.append(np.fromiter(weights.keys(), np.int32, len(weights)))
            weight.append(np.fromiter(weights.values(), np.float32, len(weights)))
        row = np.repeat(np.arange(len(about), dtype=np.int32), [len(t) for t in term[1:]])
        term, weight = np.concatenate(term), np.concatenate(weight)
        order = alike_together(row, term, weight, len(about), block)
        self.ids = np.array([about[r][0] for r in order], np.int64)
        self.toxic = np.array([about[r][1] for r in order], bool)
        self.stands_for = np.array([about[r][2] for r in order], float)
        row = np.argsort(order).astype(np.int32)[row]

        found_in = np.bincount(term, minlength=vocabulary)
        common = np.flatnonzero(found_in > _COMMON * len(about))
        self.column = np.full(vocabulary, -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[term]
        some = column >= 0
        self.blocks = np.zeros((-(-len(about) // block), len(common), block), np.float32)
        self.blocks[row[some] // block, column[some], row[some] % block] = weight[some]
        self.most = self.blocks.max(axis=2).T

        rest = np.flatnonzero(~some)[np.argsort(term[~some], kind="stable")]
        self.row, self.weight = row[rest], weight[rest]
        self.count = np.where(self.column < 0, found_in, 0)
        self.begin = np.cumsum(self.count) - self.count

    def search(
        self, term: np.ndarray, weight: np.ndarray, offsets: np.ndarray, k: int, leave_out: Iterable[int | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the cosines and row numbers of its ``k`` nearest examples that share a term.

        Ties go to the smaller id.  ``leave_out`` names one example for each text that is not to be found.
        """
        texts, (blocks, common, size) = len(offsets) - 1, self.blocks.shape
        text, column = np.repeat(np.arange(texts), np.diff(offsets)), self.column[term]
        grid = np.zeros((texts, common), np.float32)
        grid[text[column >= 0], column[column >= 0]] = weight[column >= 0]
        cosines = np.zeros((texts, blocks * size), np.float32)
        for t, (a, b) in enumerate(zip(offsets, offsets[1:])):
            count = self.count[term[a:b]]
            at = np.arange(count.sum()) + np.repeat(self.begin[term[a:b]] - np.cumsum(count) + count, count)
            cosines[t] = np.bincount(self.row[at], self.weight[at] * np.repeat(weight[a:b], count), blocks * size)
        by_block = cosines.reshape(texts, blocks, size)
        bound = by_block.max(axis=2, initial=0) + grid @ self.most
        own = np.zeros(cosines.shape, bool)
        own[:, : len(self.ids)] = [self.ids == i for i in leave_out]

        def nearest_in(opened: np.ndarray) -> np.ndarray:
            for block in np.flatnonzero(opened.any(axis=0)):
                some = np.flatnonzero(opened[:, block])
                by_block[some, block] += grid[some] @ self.blocks[block]
            cosines[own] = 0
            return np.partition(cosines, -k, axis=1)[:, -k] if cosines.shape[1] > k else np.zeros(texts, np.float32)

        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argsort(-bound, axis=1)[:, :_FIRST], True, axis=1)
        # bounds and cosines are rounded differently
        least = nearest_in(first)
        least = nearest_in(~first & (bound >= least[:, None] * (1 - 1e-5)))
        for cosine, limit in zip(cosines, least):
            row = np.flatnonzero((cosine >= limit) & (cosine > 0))
            row = row[np.lexsort((self.ids[row], -cosine[row]))[:k]]
            yield cosine[row], row

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``search`` for one text, given by its terms."""
        return next(self.search(term, weight, np.array([0, len(term)]), k, [leave_out]))


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, nearest: int = NEAREST) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``evidence`` of every document.

    ``labels`` has ``doc_id`` and ``toxic``.  Labelled documents that are not held out serve as
    examples, about ``examples`` of each label, drawn by a hash of the id, fewer if their texts are so long that
    they have over ``MOST_TERMS`` terms in all.  ``evidence``
    lists the nearest examples' ids, nearest first.  A text that shares no term with
    any example, an empty or NULL one too, scores the share of toxic documents among the labelled.
    A document is never its own evidence.  Without labels of both kinds every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.when(F.col("toxic") == 1, examples / max(1, sizes.get(1, 0))).otherwise(examples / max(1, sizes.get(0, 0)))
    # about two times ``examples`` rows, so they fit in every task and no text moves to meet them
    sample = F.broadcast(known.withColumn("turn", draw / share).where("turn < 1").dropDuplicates(["doc_id"]).checkpoint())
    kind = rows.schema["doc_id"].dataType.simpleString()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = np.unique(terms(piece.column("text"))[1])
            term, count, offsets = count_terms(piece.column("text"), Vocabulary(found))
            # near copies mostly share their smallest shingle hash
            text, hashes = sketch(piece.column("text"))
            smallest = np.zeros(piece.num_rows, np.int64)
            smallest[text[::-1]] = hashes[::-1].view(np.int64)
            lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(v)) for v in (found[term].view(np.int64), count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [*piece.select(["doc_id", "toxic", "turn"]).columns, pa.array(smallest), *lists],
                ["doc_id", "toxic", "turn", "copies", "terms", "counts"],
            )

    spelled = map_texts(
        rows.join(sample, "doc_id").select("doc_id", "toxic", "turn", "text"),
        spell,
        f"doc_id {kind}, toxic int, turn double, copies long, terms array<long>, counts array<int>",
    ).checkpoint()
    lengths = spelled.select("turn", F.size("terms").alias("terms")).toArrow().sort_by("turn")
    within = np.cumsum(lengths["terms"].to_numpy()) - lengths["terms"].to_numpy() < MOST_TERMS
    last = float(lengths["turn"].to_numpy()[within].max(initial=0))
    drawn = spelled.where(F.col("turn") <= last).toArrow().sort_by([("doc_id", "ascending"), ("copies", "ascending")])
    toxic = drawn["toxic"].to_numpy() == 1
    of = {1: int(toxic.sum()), 0: int((~toxic).sum())}
    if not of[0] or not of[1]:
        drawn, toxic = drawn.slice(0, 0), toxic[:0]
    length = pc.list_value_length(drawn["terms"]).to_numpy()
    vocabulary, term = np.unique(pc.list_flatten(drawn["terms"]).to_numpy().view(np.uint64), return_inverse=True)
    known_terms = Vocabulary(vocabulary)
    often = pc.list_flatten(drawn["counts"]).to_numpy()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last place counts the documents
        found_in = np.zeros(len(vocabulary) + 1, np.int64)
        for piece in pieces(batches, "text"):
            found_in += np.bincount(count_terms(piece.column("text"), known_terms)[0], minlength=len(found_in))
            found_in[-1] += piece.num_rows
        some = np.flatnonzero(found_in)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(found_in[some])], ["term", "docs"])

    counted = map_texts(rows.select("text"), tally, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    found_in = np.zeros(len(vocabulary) + 1)
    found_in[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    value = np.maximum(np.log((1 + found_in[-1]) / (1 + found_in[:-1])), 1e-3)
    if len(toxic):
        value *= term_worth(np.repeat(np.arange(len(toxic)), length), term, toxic, drawn["copies"].to_numpy(), len(vocabulary))

    def weigh(term: np.ndarray, count: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(count)) * value[term]
        squares = np.r_[0, np.cumsum(weight**2)]
        return (weight / np.repeat(np.sqrt(np.diff(squares[offsets])), np.diff(offsets))).astype(np.float32)

    stands = {y: sizes.get(y, 0) / max(1, of[y]) for y in (0, 1)}
    offsets = np.r_[0, np.cumsum(length)].astype(np.int64)
    weight = weigh(term, often, offsets)
    index = ExampleIndex(
        (
            (doc_id, y, stands[y], dict(zip(term[a:b].tolist(), weight[a:b].tolist())))
            for doc_id, y, a, b in zip(drawn["doc_id"].to_pylist(), toxic.astype(int).tolist(), offsets, offsets[1:])
        ),
        len(vocabulary),
    )
    without = sizes.get(1, 0) / sum(sizes.values()) if len(toxic) else 0.0
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        # larger pieces share the reading of each block
        for piece in pieces(batches, "text", size=1 << 20):
            term, count, offsets = count_terms(piece.column("text"), known_terms)
            score, evidence = [], []
            for cosine, row in index.search(term, weigh(term, count, offsets), offsets, nearest, piece.column("doc_id").to_pylist()):
                votes = cosine * index.stands_for[row]
                score.append(float(votes[index.toxic[row]].sum() / votes.sum()) if len(row) else without)
                evidence.append(index.ids[row].tolist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.clip(score, 0, 1), pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    scored = map_texts(rows, vote, f"doc_id {kind}, score double, evidence array<long>")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "evidence"
    )
