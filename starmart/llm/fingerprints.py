"""Document fingerprints that compare texts of very unequal length.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range.  Its size follows the text's, so the share of one fingerprint found in
another estimates how much of one text the other contains, even when one is a
paragraph and the other a book.  The fingerprint of two texts together is the
union of theirs.  A text too short to have a hash below the fraction keeps its
smallest one, which says when it equals another text but not what contains it;
texts of under about 40 words may be that short.  Where the texts themselves are at hand, as in
``fingerprint_columns``, such pairs are compared by all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.text import map_texts, pieces, shingles, slice_hashes, utf8, words

SHINGLE = 5
FRACTION = 1 / 8
_BYTES = 5


def sketch(texts: pa.Array, shingle: int = SHINGLE, fraction: float = FRACTION) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every kept shingle, sorted and without repeats."""
    data, offsets = utf8(pc.utf8_lower(texts))
    start, end, first = words(data, offsets)
    text, _, hashes = shingles(slice_hashes(data, start, end), first, shingle)
    hashes >>= np.uint64(64 - 8 * _BYTES)
    kept = hashes < np.uint64(fraction * (1 << 8 * _BYTES))
    bare = np.zeros(len(texts), bool)
    bare[text] = True
    bare[text[kept]] = False
    if bare.any():
        rest = np.flatnonzero(bare[text])
        rest = rest[np.lexsort((hashes[rest], text[rest]))]
        kept[rest[np.r_[True, text[rest][1:] != text[rest][:-1]]]] = True
    text, hashes = text[kept], hashes[kept]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])] if len(text) else np.zeros(0, bool)
    return text[new], hashes[new]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """For each of ``count`` text pairs, the share of the smaller sketch found in the larger.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    sizes = [np.bincount(side[0], minlength=count) for side in (a, b)]
    text, hashes = (np.concatenate(side) for side in zip(a, b))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    same = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
    shared = np.bincount(text[1:][same], minlength=count)
    smaller = np.minimum(*sizes)
    return np.where(smaller > 0, shared / np.maximum(smaller, 1), np.maximum(*sizes) == 0).astype(float)


def compare(
    texts: tuple[pa.Array, pa.Array], sketches: tuple[tuple[np.ndarray, np.ndarray], ...], shingle: int = SHINGLE, fraction: float = FRACTION
) -> np.ndarray:
    """``likeness`` of each pair of texts by their sketches, or by all shingles where one has no hash below the fraction."""
    found = likeness(*sketches, len(texts[0]))
    limit = np.uint64(fraction * (1 << 8 * _BYTES))
    short = np.unique(np.concatenate([text[hashes >= limit] for text, hashes in sketches]))
    if len(short):
        whole = [sketch(side.take(pa.array(short)), shingle, 1.0) for side in texts]
        found[short] = likeness(*whole, len(short))
    return found


def as_text(found: tuple[np.ndarray, np.ndarray], count: int) -> pa.Array:
    """Each sketch as a string of its hashes, ten hex digits each."""
    cells = found[1].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :].tobytes().hex()
    offsets = np.searchsorted(found[0], np.arange(count + 1)) * 2 * _BYTES
    return pa.Array.from_buffers(pa.string(), count, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(cells.encode())])


def fingerprint_columns(
    df: DataFrame,
    keep: list[str],
    fingerprints: dict[str, str],
    near: dict[str, tuple[str, str]],
    shingle: int = SHINGLE,
    fraction: float = FRACTION,
) -> DataFrame:
    """Fingerprint and compare text columns of the same row.

    Returns the ``keep`` columns, then a fingerprint per ``{name: text column}``
    and a likeness from 0 to 1 per ``{name: (text column, text column)}``.  NULL counts as an empty
    text, whose fingerprint is the empty string.  Equal texts have equal
    fingerprints; letter case and white space make no difference.
    """
    columns = list(dict.fromkeys([*fingerprints.values(), *(c for pair in near.values() for c in pair)]))
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField(name, T.StringType()) for name in fingerprints]
        + [T.StructField(name, T.DoubleType()) for name in near]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, *columns):
            n = piece.num_rows
            found = {c: sketch(piece.column(c), shingle, fraction) for c in columns}
            made = [piece.column(c) for c in keep] + [as_text(found[c], n) for c in fingerprints.values()]
            made += [pa.array(compare((piece.column(a), piece.column(b)), (found[a], found[b]), shingle, fraction)) for a, b in near.values()]
            yield pa.RecordBatch.from_arrays(made, schema.names)

    return map_texts(df.select(*dict.fromkeys([*keep, *columns])), read, schema)
