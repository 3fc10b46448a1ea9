"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced letter have nearly
the same letters.  Seen as a set of (letter, how many times so far), one word turns
into the other by changing at most two members.  The members are dealt
into five parts by a hash.  Two changes touch at most two parts, so the other
three are equal, and among the ten ways to leave out two parts one gives
both words the same signature.  No near pair is missed.

Words of the same letters in another order share signatures as well, so a
signature also takes the first three or the last four letters, which one
changed letter cannot both alter in a word of seven or more.  Words are
then joined on equal signatures, and the few candidates are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import map_texts, mix, pieces
from starmart.sources.store import ensure_checkpoint_dir

LEAST_LETTERS = 7
PARTS = 5
_START, _END = 3, 4
_HELD_WORDS = 200_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of at least ``least_letters`` letters stands in the texts: ``word, n``.

    A word is an unbroken run of the letters A to Z and of the characters U+00C0 to
    U+00FF.  Only A to Z are lower-cased.  NULL and empty texts have no words.
    """
    # in UTF-8 the characters U+00C0 to U+00FF are the byte C3 and one more
    run = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for piece in pieces(batches, "text"):
            for value in piece.column("text").cast(pa.binary()).to_pylist():
                if value:
                    found.update(run.findall(value.lower()))
            if len(found) > _HELD_WORDS:
                yield counted(found)
                found.clear()
        yield counted(found)

    def counted(found: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
        )

    parts = map_texts(docs.select(docs[text].cast("string").alias("text")), count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(column: pa.Array) -> np.ndarray:
    """The 64-bit signatures of each word, one row per word.

    Words that differ by one letter have at least one column in which they are equal.
    """
    texts = column.to_pylist()
    letter = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    size = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(texts)), size)
    # the how-manieth of its kind each letter is in its word
    order = np.lexsort((letter, word))
    new = np.ones(len(order), bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (letter[order][1:] != letter[order][:-1])
    at = np.arange(len(order))
    member = mix(letter[order] * np.uint64(1 << 32) + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) + np.uint64(1))
    part = member % np.uint64(PARTS)
    sums = np.stack([np.add.reduceat(np.where(part == p, member, np.uint64(0)), first) for p in range(PARTS)])

    ends = []
    for places in (range(_START), range(-_END, 0)):
        held = np.zeros(len(texts), np.uint64)
        for place in places:
            held = mix(held + letter[first + place + (size if place < 0 else 0)] + np.uint64(1))
        ends.append(held)
    whole = sums.sum(0)
    columns = [
        mix(mix(whole - sums[a] - sums[b]) + held + np.uint64(k))
        for k, ((a, b), held) in enumerate((pair, held) for pair in combinations(range(PARTS), 2) for held in ends)
    ]
    return np.stack(columns, axis=1)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``counts`` has distinct words of seven or more letters in ``word`` and their number in ``n``.
    Returns each pair once, as ``a, a_n, b, b_n``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = signatures(batch.column("word")).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), lists], ["word", "n", "keys"])

    signed = map_texts(counts.select("word", "n"), sign, "word string, n long, keys array<long>").checkpoint()
    left = signed.select(F.explode("keys").alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = signed.select(F.explode("keys").alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right, "key").where(near).select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(counts: DataFrame, least_count: int = 2, times: int = 10) -> DataFrame:
    """The usual form of every word that looks like a misspelling.

    ``counts`` is what ``count_words`` returns; words with fewer than ``least_count`` occurrences are left out.
    Returns ``word``, ``n``, ``n_near`` (how many words are one letter away), ``form`` (the most
    frequent of them, if it occurs at least ``times`` as often as the word itself; ties go to the first in code-point order),
    ``form_n`` and ``root``: where the chain of forms from this word ends.  No words give no rows.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    known = counts.where(F.col("n") >= least_count).select("word", "n").checkpoint()
    near = near_words(known).select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("best")),
                F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("best")),
            )
        ).alias("of")
    )
    best = near.groupBy("of.word").agg(F.count("*").alias("n_near"), F.min("of.best").alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = known.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Each word with the end of its chain; every round doubles the steps taken.

    A form is at least several times as frequent as its word, so chains are short and never turn back.
    """
    while True:
        onward = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = pointers.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        pointers = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return pointers
