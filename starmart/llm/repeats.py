"""Repeated passages by hashing sentences and lines.

Texts are cut at sentence ends and line breaks.  Each unit is normalised and
hashed, and the digests are grouped over the whole corpus.  A unit's earliest
occurrence, by document id and then by place, stays; the others are repeats.
Repeats that follow each other form a passage, and a passage of at least
``least_words`` words is removed.  Shorter ones, such as a licence line, are
left where they are.

A digest may belong to a third of all documents.  Earliest occurrences are
partial-then-final minimums, and the join that finds the repeats reads a
checkpointed table, so Spark can split a hot digest over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import map_texts, pieces
from starmart.sources.store import ensure_checkpoint_dir

LEAST_WORDS = 25
UNIT_WORDS = 6
_SENTENCE = re.compile(r"[^\n.!?。！？]*(?:[.!?。！？]+|\n|$)")
#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]")


def units(text: str) -> list[tuple[int, int, int, int]]:
    """Digest, start, end and word count of every unit of a text.

    A unit ends with the first sentence or line that brings it to ``UNIT_WORDS`` words, so
    "No." or a shouted word is no unit of its own, and two texts that share a
    passage cut it alike after its first long sentence.  Letter case, white space and closing marks
    make no difference to the digest.  In scripts written without spaces, two letters count as a word.
    """
    found = []
    unspaced = not text.isascii() and bool(_UNSPACED.search(text))
    size = 0
    words: list[str] = []
    start = None
    for match in _SENTENCE.finditer(text):
        own = match.group().split()
        if own:
            start = match.start() if start is None else start
            words += own
            size += max(len(own), len(_UNSPACED.findall(match.group())) // 2 if unspaced else 0)
        if words and (size >= UNIT_WORDS or match.end() == len(text)):
            normal = " ".join(words).lower().rstrip(".!?。！？ ").encode("utf-8", "surrogatepass")
            found.append((xxhash.xxh3_64_intdigest(normal), start, match.end(), size))
            words, start, size = [], None, 0
    return found


def text_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``digest, doc_id, place, start, stop, words``: one row per unit of every text that has an id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [units(t or "") for t in piece.column("text").to_pylist()]
            count = [len(f) for f in found]
            flat = np.array([u for f in found for u in f], np.uint64).reshape(-1, 4)
            owner = piece.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), count)))
            place = np.concatenate([np.arange(n, dtype=np.int32) for n in count])
            rest = [pa.array(flat[:, k].astype(np.int32)) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat[:, 0].view(np.int64) if len(flat) else np.zeros(0, np.int64)), owner, pa.array(place), *rest],
                ["digest", "doc_id", "place", "start", "stop", "words"],
            )

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id IS NOT NULL")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_texts(source, read, f"digest long, doc_id {kind}, place int, start int, stop int, words int")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages to remove: one row per run of units that stand earlier in the corpus.

    Returns ``doc_id``, ``start`` and ``stop`` (character offsets in the original text, end
    excluded), ``words``, and ``first_doc_ids``, the documents that keep the
    passage.  Rows that repeat a document's id and text count as one document.  NULL and
    empty texts, and rows without an id, have no passages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = text_units(docs, doc_id, text)
    first = (
        found.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last"))
        .where("first != last")
        .select("digest", "first")
        .checkpoint()
    )
    repeats = (
        found.join(first, "digest")
        .where("first != struct(doc_id, place)")
        .select("doc_id", "place", "start", "stop", "words", F.col("first.doc_id").alias("kept_in"))
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "place"])
    )
    # units that follow each other share the difference between their place and their rank
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    return (
        repeats.withColumn("run", run)
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("words").alias("words"),
            F.array_sort(F.collect_set("kept_in")).alias("first_doc_ids"),
        )
        .where(F.col("words") >= least_words)
        .select(F.col("doc_id").alias(doc_id), "start", "stop", "words", "first_doc_ids")
    )


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of ``text``, and ``kept_spans``: where each kept part stood in the original.

    A column of that name in ``docs`` is replaced.
    """
    spans = passages.groupBy(doc_id).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_cut"))
    cut = F.coalesce("_cut", F.array().cast("array<struct<start:int,stop:int>>"))
    begins = F.concat(F.array(F.lit(0)), F.transform(cut, lambda c: c["stop"]))
    ends = F.concat(F.transform(cut, lambda c: c["start"]), F.array(F.length(text)))
    kept = F.filter(
        F.transform(F.arrays_zip(begins.alias("start"), ends.alias("stop")), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))),
        lambda s: s["start"] < s["stop"],
    )
    joined = docs.join(spans, doc_id, "left").withColumn("kept_spans", kept)
    parts = F.transform("kept_spans", lambda s: F.substring(F.col(text), s["start"] + 1, s["stop"] - s["start"]))
    return joined.withColumn(text, F.when(F.col(text).isNotNull(), F.array_join(parts, ""))).select(*[c for c in docs.columns if c != "kept_spans"], "kept_spans")
