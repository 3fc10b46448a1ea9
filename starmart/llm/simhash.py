"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds, for each of 64 bits, whether most of its word
shingles' hashes have the bit set.  Documents link when their fingerprints
differ in at most ``distance`` bits, and links chain into groups.

Covering masks find every such pair.  With radius r, each bit gets a vector
of r + 1 binary digits, and every nonzero vector v gives one mask: the bits
whose vector has an odd overlap with v.  The vectors of r differing bits
cannot span all r + 1 dimensions, so some v is orthogonal to all of them, and
that mask hides every difference: the pair is equal under it.  Other methods
of this kind miss pairs by chance; this one cannot.

Equal fingerprints are merged first, so copies cost nothing further.  Within a
bucket, fingerprints are compared against those not reached yet, which finds a
group of near copies in about one pass and writes one link per member.  A
bucket too crowded for one task is linked through shared midpoints instead:
two fingerprints differ in at most r bits exactly if some value lies within
half the distance of both.  That takes no comparison of pairs and splits over
any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.listed import select_listed
from starmart.llm.text import map_texts, pieces
from starmart.operators.components import link_components
from starmart.sources.store import ensure_checkpoint_dir

CROWDED = 100_000
_SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text in UTF-8; 0 for a text without words.

    Letters A to Z count as lower case.  A shingle is ``shingle`` words joined
    by single spaces, repeats included; a shorter text is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, _SEED)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = np.array([digest(joined[a : b - 1], _SEED) for a, b in zip(starts, starts[shingle:])], "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 14):
        part = hashes[begin : begin + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text as a signed 64-bit number; NULL text counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            values = np.array([simhash(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(values)], ["doc_id", "value"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(source, read, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, value long")


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one hides any ``distance`` or fewer differing bits out of 64."""
    vectors = [bit % (2 << distance) for bit in range(64)]
    return [sum(1 << bit for bit, m in enumerate(vectors) if (m & v).bit_count() & 1) for v in range(1, 2 << distance)]


def near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    crowded: int = CROWDED,
) -> DataFrame:
    """Each document's fingerprint and group.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in the document's group.  A
    text without words has fingerprint zero and links like any other.  Rows
    without an id take part in links; a group of such rows alone has a NULL
    component.  An empty table gives an empty result.  ``crowded`` is the number of different
    fingerprints from which a bucket is linked through midpoints.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, doc_id, text).checkpoint()
    distinct = found.groupBy("value").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = link_components(near_links(distinct.select("value"), distance, crowded))
    members = distinct.join(labels.withColumnRenamed("node", "value"), "value", "left").select(
        "value", "first_id", F.coalesce("component", "value").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    groups = members.join(smallest, "component").select("value", "component_id").checkpoint()
    return found.join(groups, "value").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_links(values: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that join any two distinct 64-bit ``value`` rows within ``distance`` bits, directly or in steps."""
    masks = covering_masks(distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = values.select(
        "value",
        F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "shared"),
    ).select("value", "mask", F.xxhash64("mask", "shared").alias("bucket"))
    full = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("bucket").checkpoint()
    if full.isEmpty():
        return _compare_buckets(buckets, distance)
    return _compare_buckets(buckets.join(full, "bucket", "left_anti"), distance).unionByName(
        _meet_halfway(buckets.join(full, "bucket", "left_semi"), masks, distance)
    )


def _compare_buckets(buckets: DataFrame, distance: int) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            bucket, value = (batch.column(c).to_numpy() for c in ("bucket", "value"))
            last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if kept and (not len(bucket) or kept[-1][0][-1] == bucket[-1]):
                kept.append((bucket, value))
                continue
            kept.append((bucket[:last], value[:last]))
            yield _links_within(*map(np.concatenate, zip(*kept)), distance)
            kept = [(bucket[last:], value[last:])]
        if kept:
            yield _links_within(*map(np.concatenate, zip(*kept)), distance)

    ordered = buckets.select("bucket", "value").repartition("bucket").sortWithinPartitions("bucket", "value")
    return ordered.mapInArrow(link, "a long, b long")


def _links_within(bucket: np.ndarray, value: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links between near values of each bucket; ``bucket`` is sorted."""
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    size = np.diff(np.r_[start, len(bucket)])
    head = np.repeat(start, size)
    near = np.bitwise_count((value ^ value[head]).view(np.uint64)) <= distance
    direct = np.flatnonzero(near & (head != np.arange(len(value))))
    a, b = [value[head[direct]]], [value[direct]]
    apart = np.add.reduceat(~near, start, dtype=np.int64) if len(start) else start
    for k in np.flatnonzero((apart > 0) & (size > 2)):
        for root, reached in _reach(value[start[k] : start[k] + size[k]], distance):
            a.append(np.full(len(reached), root))
            b.append(reached)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _reach(values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each group of values linked in steps, its first value and batches of the others."""
    left = values
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count((left ^ queue.pop()).view(np.uint64)) <= distance
            if near.any():
                yield root, left[near]
                queue.extend(left[near])
                left = left[~near]


def _meet_halfway(buckets: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Link the values of a bucket that share a midpoint.

    Values of one bucket differ only outside its mask.  Each is listed under
    every value within half the distance there; with an odd distance, under
    those one bit further too, and each of these links to one of the nearer.
    """
    near, far = distance // 2, (distance + 1) // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = {}
        for batch in batches:
            value, mask = (batch.column(c).to_numpy() for c in ("value", "mask"))
            for m in np.unique(mask):
                if m not in flips:
                    free = [1 << bit for bit in range(64) if not masks[m] >> bit & 1]
                    flips[m] = np.array([sum(c) for k in range(far + 1) for c in combinations(free, k)], np.uint64).view(np.int64)
                own = value[mask == m]
                inner = np.bitwise_count(flips[m].view(np.uint64)) <= near
                for begin in range(0, len(own), 512):
                    some = own[begin : begin + 512]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array((some[:, None] ^ flips[m]).ravel()),
                            pa.array(np.repeat(some, len(flips[m]))),
                            pa.array(np.tile(inner, len(some))),
                        ],
                        ["middle", "b", "inner"],
                    )

    listed = buckets.select("value", "mask").mapInArrow(spread, "middle long, b long, inner boolean")
    first = listed.where("inner").groupBy("middle").agg(F.min("b").alias("a")).checkpoint()
    return listed.join(first, "middle").select("a", "b").where("a != b")


def keep_one_per_group(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of every group, with all columns of ``docs``.

    ``groups`` comes from ``near_duplicates``.  Of rows that repeat an id, one
    stays.  Rows without an id cannot be told apart by it and all stay.
    """
    groups = groups.select(doc_id, "component_id").where(F.col(doc_id).isNotNull()).checkpoint()
    left = select_listed(docs, groups.where(F.col(doc_id) != F.col("component_id")), listed=False, doc_id=doc_id)
    repeated = groups.groupBy(doc_id).count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return left
    once = select_listed(left, repeated, listed=True, doc_id=doc_id).dropDuplicates([doc_id])
    return select_listed(left, repeated, listed=False, doc_id=doc_id).unionByName(once)
