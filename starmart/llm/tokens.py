"""Token-id files: ids of all documents end to end, with Elias-Fano coded document boundaries.

The files are a Parquet data set of segments.  A segment holds a run of
documents in id order:

===============  ==============================================================
``partition``    range partition the segment belongs to; partitions follow the id order
``number``       the segment's place in its partition, from 0
``documents``    number of documents
``tokens``       number of ids
``before``       ids in the partition's earlier segments
``width``        bytes per id, 2 or 4
``ids``          all ids, little-endian
``doc_ids``      the documents' ids
``low_bits``     number of low bits per boundary
``low``          the low bits of every boundary, packed
``high``         the high parts in unary, packed: bit ``high part + k`` is set for boundary k
===============  ==============================================================

Boundary k is the position just after document k's last id.  Elias-Fano takes
about 2 + log2(tokens / documents) bits for each instead of 64, and selecting
the k-th set bit of ``high`` gives any boundary back without reading the others.

Spark's writer commits the files, so they can lie in any store it knows, and a
lost executor's task is written again in full.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.text import map_texts, pieces

SEGMENT_TOKENS = 1 << 20
_REMEMBERED = 1 << 18
_LONGEST = 100
_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_PLAIN = re.compile("[\t-\r -~ß-öø-ÿ]*")
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^\sa-z0-9ß-öø-ÿ]+")
_SCHEMA = (
    "partition int, number int, documents int, tokens int, before long, width int, ids binary, doc_ids array<long>, "
    "low_bits int, low binary, high binary"
)


def encode_boundaries(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Elias-Fano code of a non-decreasing sequence: low bit count, packed low bits, packed unary high parts."""
    n = len(ends)
    top = int(ends[-1]) if n else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros((top >> low_bits) + n, np.uint8)
    high[(ends >> low_bits) + np.arange(n)] = 1
    return (
        low_bits,
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
    )


class Boundaries:
    """Random access to Elias-Fano coded boundaries."""

    _STEP = 512

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self._low = np.frombuffer(low, np.uint8)
        self._high = np.frombuffer(high, np.uint8)
        # set bits before every block of bytes: the samples that select starts from
        ones = np.bitwise_count(self._high)
        self._before = np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), self._STEP), dtype=np.int64))] if len(ones) else np.zeros(1, np.int64)

    def select(self, k: int) -> int:
        """Boundary ``k``, read from one block of the high bits."""
        block = int(np.searchsorted(self._before, k, side="right")) - 1
        bits = np.unpackbits(self._high[block * self._STEP : (block + 1) * self._STEP], bitorder="little")
        at = block * self._STEP * 8 + int(np.flatnonzero(bits)[k - self._before[block]])
        return ((at - k) << self.low_bits) | self._low_part(k)

    def _low_part(self, k: int) -> int:
        first = k * self.low_bits
        chunk = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (chunk >> first % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every boundary in order."""
        at = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self._low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return ((at - np.arange(self.count)) << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1)


class WordIds(dict):
    """Stored ids of every piece of text met so far, encoded when first looked up.

    Only for a tokenizer that ignores letter case, drops white space and splits
    texts into contractions, runs of letters, single digits and runs of other marks.  A text of
    plain characters is split here, in one pass, so that a word is encoded
    once and not once per text; any other text is encoded word by word.
    """

    def __init__(self, path: str, end_id: int):
        self._whole = Tokenizer.from_file(path)
        # letters that are already lower case and composed need no clean-up and no further split
        self._letters = Tokenizer(self._whole.model)
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.width = 2 if max(self._whole.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def __missing__(self, piece: str) -> bytes:
        tokenizer = self._letters if _LETTERS.fullmatch(piece) else self._whole
        ids = array("H" if self.width == 2 else "I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= _LONGEST:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids, ``width`` bytes each."""
        if len(self) > _REMEMBERED:
            self.clear()
        plain = text.lower()
        pieces = _PIECES.findall(plain) if _PLAIN.fullmatch(plain) and "<|" not in plain else text.split(" ")
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def word_ids(path: str, end_id: int) -> WordIds:
    """One table per Python worker, which keeps it from task to task."""
    return WordIds(path, end_id)


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the ids to a new folder ``path``, in ascending order of document id.

    ``tokenizer`` is the file of a tokenizer that splits at white space and drops
    it.  ``end_id`` follows each document.  NULL text counts as empty, rows
    without an id come first, and repeated ids stand next to each other.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer, end_id)
        width, end = words.width, end_id.to_bytes(words.width, "little")
        number, before, held, doc_ids, ends, size = 0, 0, [], [], [], 0
        partition = None
        for piece in pieces(batches, "text"):
            partition = piece.column("part")[0].as_py()
            for key, value in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                held += (words.encode(value or ""), end)
                size += len(held[-2]) // width + 1
                doc_ids.append(key)
                ends.append(size)
                if size >= SEGMENT_TOKENS:
                    yield segment(partition, number, before, width, held, doc_ids, ends)
                    number, before = number + 1, before + size
                    held, doc_ids, ends, size = [], [], [], 0
        if ends:
            yield segment(partition, number, before, width, held, doc_ids, ends)

    def segment(partition, number, before, width, held, doc_ids, ends) -> pa.RecordBatch:
        low_bits, low, high = encode_boundaries(np.array(ends, np.int64))
        values = [partition, number, len(ends), ends[-1], before, width, b"".join(held), doc_ids, low_bits, low, high]
        kinds = [pa.int32()] * 4 + [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary()]
        names = ["partition", "number", "documents", "tokens", "before", "width", "ids", "doc_ids", "low_bits", "low", "high"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = (
        source.repartitionByRange(partitions, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("part", F.spark_partition_id())
    )
    map_texts(ordered, encode, _SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` holds the
    document's ids as little-endian 32-bit integers, whatever their stored width.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("partition").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = Boundaries(s["documents"], s["low_bits"], s["low"], s["high"]).all()
                begins = np.r_[0, ends[:-1]]
                ids = np.frombuffer(s["ids"], f"<u{s['width']}").astype("<u4")
                offsets = (np.r_[0, ends] * 4).astype(np.int32)
                cells = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [pa.array(s["doc_ids"], pa.int64()), pa.array(begins + s["base"] + s["before"]), pa.array(ends - begins), cells]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return files.join(F.broadcast(bases), "partition").mapInArrow(cut, "doc_id long, start long, n_tokens long, ids binary")
