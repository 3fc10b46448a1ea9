"""Language identification with a byte convolutional network.

A text is cut into windows of 128 bytes.  Filters two, three and four bytes
wide slide over each window; every filter keeps its largest response, and a
softmax over these gives the window's languages.  A text's language is the one
its windows favour together.  The network is small enough to train in NumPy on
the driver from a bounded sample, and is applied to all windows of a batch at
once: a filter's response to a byte pair is looked up in a table, not computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.folds import held_out
from starmart.llm.text import map_texts, pieces, utf8

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_DOCUMENTS = 1000
SAMPLE_WINDOWS = 6
UNDETERMINED = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of lower-cased texts, padded with spaces, and the number of windows of each text."""
    data, offsets = utf8(pc.utf8_lower(texts))
    size = np.diff(offsets)
    count = np.maximum(1, -(-size // WINDOW))
    first = np.r_[0, np.cumsum(count)]
    out = np.full(first[-1] * WINDOW, 0x20, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], size)] = data
    return out.reshape(-1, WINDOW), count


class ByteNetwork:
    """Multi-width byte filters, max pooling over the window, softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.shift = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, data: np.ndarray, target: np.ndarray, steps: int = 700, batch: int = 128, rate: float = 0.02) -> ByteNetwork:
        """Train by Adam on windows and language numbers; languages are drawn equally often."""
        rng = np.random.default_rng(5)
        parameters = [*self.filters, self.shift, self.out, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        of = [np.flatnonzero(target == k) for k in range(len(self.languages))]
        rows = np.arange(batch)
        for step in range(1, steps + 1):
            label = rng.integers(0, len(of), batch)
            x = data[[of[k][rng.integers(len(of[k]))] for k in label]]
            pooled, at = [], []
            for f in self.filters:
                span = WINDOW - len(f) + 1
                response = sum(f[k][x[:, k : k + span]] for k in range(len(f)))
                at.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, at[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, 1) + self.shift, 0)
            error = _softmax(hidden @ self.out + self.bias)
            error[rows, label] -= 1
            error /= batch
            back = (error @ self.out.T) * (hidden > 0)
            slopes = []
            for k, f in enumerate(self.filters):
                slope = np.zeros_like(f)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(f)):
                    np.add.at(slope[j], (x[rows[:, None], at[k] + j], np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            now = rate * (1 - step / (steps + 1))
            for p, slope, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                p -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        return self

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, response tables by byte pair (by byte for an odd last one)."""
        return [
            [
                (f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(f) else f[k]
                for k in range(0, len(f), 2)
            ]
            for f in self.filters
        ]

    def predict(self, data: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of every window."""
        result = []
        for begin in range(0, len(data), 1024):
            # byte positions first: each step then works on one position of all windows, in cache
            x = data[begin : begin + 1024].T.astype(np.intp, order="C")
            pairs = (x[:-1] << 8) | x[1:]
            pooled = np.full((len(WIDTHS), x.shape[1], FILTERS), -np.inf, np.float32)
            response, more = np.empty((2, x.shape[1], FILTERS), np.float32)
            for best, width, (first, *rest) in zip(pooled, WIDTHS, tables):
                for at in range(WINDOW - width + 1):
                    np.take(first, pairs[at], axis=0, out=response, mode="clip")
                    for k, part in enumerate(rest, 1):
                        np.take(part, (pairs if len(part) > 256 else x)[at + 2 * k], axis=0, out=more, mode="clip")
                        np.add(response, more, out=response)
                    np.maximum(best, response, out=best)
            hidden = np.maximum(np.concatenate(pooled, 1) + self.shift, 0)
            result.append(_softmax(hidden @ self.out + self.bias))
        return np.concatenate(result)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Learn the languages of ``docs`` (``doc_id, text, lang``) from the documents that are not held out.

    About ``sample`` documents of each language are drawn by a hash of their id,
    and up to six windows of each, spread over the whole text.  That bounds what the driver
    receives.  Returns None without a labelled document.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))])

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, count = windows(piece.column("text"))
            first = np.r_[0, np.cumsum(count)[:-1]]
            taken = [f + np.unique(np.linspace(0, n - 1, SAMPLE_WINDOWS).astype(int)) for f, n in zip(first, count)]
            langs = np.repeat(np.array(piece.column("lang").to_pylist(), object), [len(t) for t in taken])
            rows = data[np.concatenate(taken)]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "bytes"])

    drawn = labelled.where(draw < share[F.col("lang")]).select("lang", "text")
    rows = sorted(map_texts(drawn, some, "lang string, bytes binary").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).fit(data, np.array([languages.index(r["lang"]) for r in rows]))


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the mean probability of the predicted language over the text's
    windows.  A text that is NULL or has no letter is ``und`` with score 0, and
    so is every text when nothing was learned.
    """
    source = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"),
    )
    tables = network.tables() if network else []
    shared = docs.sparkSession.sparkContext.broadcast((network, tables))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tables = shared.value
        for piece in pieces(batches, "text"):
            texts = piece.column("text")
            found = [UNDETERMINED] * len(texts)
            score = np.zeros(len(texts))
            if network:
                data, count = windows(texts)
                chances = network.predict(data, tables)
                first = np.r_[0, np.cumsum(count)[:-1]]
                best = np.add.reduceat(np.log(chances + 1e-9), first).argmax(1)
                mean = np.add.reduceat(chances, first)[np.arange(len(texts)), best] / count
                known = texts.is_valid().to_numpy(zero_copy_only=False)
                found = np.where(known, np.array(network.languages, object)[best], UNDETERMINED)
                score = np.where(known, np.clip(mean, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("held_out"), pa.array(found, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_texts(source, read, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
