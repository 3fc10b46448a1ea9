"""Document quality by Bradley-Terry pairwise ranking.

The model never learns whether a document is good, only which of two is
better.  Each preference pair joins a document labelled 1 with one labelled 0;
logistic loss on the difference of their features gives the weights, and a
document's strength is its weighted feature sum.  The cut between kept and
rejected documents is a quantile of the strengths of the labelled documents.
Every labelled document that is not held out takes part in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.folds import held_out
from starmart.llm.text import map_texts, pieces, slice_hashes, utf8, words
from starmart.operators.line_numbers import number_rows
from starmart.sources.store import ensure_checkpoint_dir

LEAST_PAIRS = 60_000
CUT = 0.7

_CLASSES = np.full(256, 7, np.uint8)
for _k, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".,;:'\"-?", b"!#$%&*|<>=/\\{}[]()@^_~+`")
):
    _CLASSES[list(_bytes)] = _k


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; a text without words has a row of its own kind, not an error."""
    data, offsets = utf8(texts)
    n = len(texts)
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    classes = np.bincount(text * 8 + _CLASSES[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    start, end, first = words(data, offsets)
    count = np.diff(first)
    per = np.maximum(count, 1)
    owner = np.repeat(np.arange(n), count)
    hashes = slice_hashes(data, start, end)
    length = end - start
    mean_length = np.bincount(owner, length, n) / per
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / per - mean_length**2, 0))
    same = owner[1:] == owner[:-1]
    echo = np.bincount(owner[1:][same & (hashes[1:] == hashes[:-1])], minlength=n) / per
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=n)
    runs = np.diff(np.r_[np.flatnonzero(new), len(order)])
    top = np.zeros(n)
    np.maximum.at(top, owner[order][new], runs)
    # a pair of neighbouring words that came before shows repeated phrases
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    pair_owner = owner[1:][same]
    order = np.lexsort((pairs, pair_owner))
    again = (pair_owner[order][1:] == pair_owner[order][:-1]) & (pairs[order][1:] == pairs[order][:-1])
    repeated = np.bincount(pair_owner[order][1:][again], minlength=n) / per
    log_count = np.log1p(count)
    columns = [mean_length, spread, echo, distinct / per, np.log1p(distinct) - log_count, top / per, repeated, log_count, np.sqrt(repeated), np.sqrt(echo)]
    return np.column_stack([classes, np.sqrt(classes[:, [1, 2, 4, 6]]), *columns, count == 0]).astype(np.float32)


@dataclass
class Ranking:
    """Feature weights, and the line that turns a strength into a score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def strength(self, x: np.ndarray) -> np.ndarray:
        return self.standard(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with strength; ``CUT`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.cut + np.log(CUT / (1 - CUT)), -30, 30)))


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``features`` and ``good`` of every labelled document that is not held out, stored once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _lists(features(piece.column("text")))], ["doc_id", "features"])

    learnable = ~held_out(F.col("doc_id"))
    source = docs.where(learnable).select("doc_id", "text")
    known = labels.where(F.col("quality").isNotNull() & learnable).select("doc_id", (F.col("quality") == 1).alias("good"))
    ensure_checkpoint_dir(docs.sparkSession)
    # labels meet the features, as these are much shorter than the texts
    return map_texts(source, read, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, features array<float>").join(known, "doc_id").checkpoint()


def _preferences(examples: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs of a good and a bad document, as ``better`` and ``worse`` features.

    Both kinds are numbered in an order by hash.  Each document of the more frequent kind meets the one of
    the other kind with its number, which starts anew when they run out, so every document has a
    pair.  Small sets go round more often, until there are ``LEAST_PAIRS`` or all pairs.
    """
    numbered = number_rows(examples, [F.col("good"), F.xxhash64("doc_id"), F.col("doc_id")], "_number")
    place = F.col("_number") - F.when(F.col("good"), bad + 1).otherwise(1)
    many, few = max(good, bad), min(good, bad)
    frequent = F.col("good") == F.lit(good >= bad)
    rounds = F.sequence(F.lit(0), F.lit(min(few, -(-LEAST_PAIRS // many)) - 1))
    names = ("better", "worse") if good >= bad else ("worse", "better")
    each = numbered.where(frequent).select(F.col("features").alias(names[0]), F.explode(F.transform(rounds, lambda k: (place + k) % few)).alias("_place"))
    other = numbered.where(~frequent).select(F.col("features").alias(names[1]), place.alias("_place"))
    return each.join(other, "_place").select("better", "worse")


def train_ranking(docs: DataFrame, labels: DataFrame) -> Ranking | None:
    """Learn from all labelled documents that are not held out; None unless both labels occur among them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  As large a share of
    these documents falls below the cut as is labelled 0.
    """
    examples = _examples(docs, labels)
    counts = {r["good"]: r["count"] for r in examples.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    good, bad = counts[True], counts[False]
    spread = examples.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("of")).first()["of"]
    model = Ranking(spread["mean"].toArray(), spread["std"].toArray() + 1e-3, np.zeros(len(spread["mean"])), 0.0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gap = model.standard(_matrix(batch.column("better"))) - model.standard(_matrix(batch.column("worse")))
                # each pair also counts turned round, as the regression wants both outcomes
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat([1.0, 0.0], len(gap))), _lists(np.concatenate([gap, -gap]))], ["label", "gap"])

    gaps = _preferences(examples, good, bad).mapInArrow(compare, "label double, gap array<double>")
    regression = LogisticRegression(featuresCol="gap", regParam=1e-3, fitIntercept=False, standardization=False)
    fitted = regression.fit(gaps.select("label", array_to_vector("gap").alias("gap")))
    # sums over tasks differ in their last digits from run to run
    model.weights = np.round(fitted.coefficients.toArray(), 6)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.strength(_matrix(batch.column("features"))))], ["doc_id", "strength"])

    strengths = examples.select("doc_id", "features").mapInArrow(measure, f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, strength double")
    ranked = number_rows(strengths, [F.col("strength"), F.col("doc_id")], "_number")
    below, above = sorted(r["strength"] for r in ranked.where(F.col("_number").isin(bad, bad + 1)).collect())
    model.cut = below + (above - below) * good / (good + bad)
    return model


def score_quality(docs: DataFrame, model: Ranking | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    ``predicted`` is 1 from a score of 0.7.  NULL text counts as empty.  Without
    a model nothing speaks against any document, and every score is 0.7.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            score = model.score(features(piece.column("text"))) if model else np.full(piece.num_rows, CUT)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    scored = map_texts(source, rank, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: Ranking | None) -> DataFrame:
    """The documents with a score of at least 0.7, with all their columns, in one pass without a shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield piece.filter(pa.array(model.score(features(piece.column("text"))) >= CUT)) if model else piece

    return map_texts(docs, keep, docs.schema)
