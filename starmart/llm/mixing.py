"""Mixing sources to target weights through a hypergeometric splitting tree.

Every source gets a target in words.  Its documents are put in a random order
that is repeated, and the stretch up to the target is cut into equal blocks,
so the source gives an exact number of blocks.  A tree then splits the output
shards in half again and again; at each node a multivariate hypergeometric draw decides
how many blocks of every source go to either half.  Each shard so receives
what a full shuffle of all blocks would have given it, though only counts are
drawn.  The shards take disjoint blocks of each source through a permutation
that is computed, not stored, and order their documents by a random key.

The driver holds one row per source; everything per document stays in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.listed import BROADCAST_ROWS
from starmart.llm.ordered import running_totals
from starmart.sources.store import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
_MOST_BLOCKS = 5e8


def word_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share out ``share`` of all words by weight, no source getting over ``most`` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [k for k, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > most * sizes[k]]
        for k in full or open_:
            targets[k] = float(most * sizes[k] if full else unit * weights[k])
            left -= targets[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def split_blocks(blocks: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets: one row per shard, one column per source."""
    if shards == 1:
        return np.array([blocks], np.int64)
    left, total = shards // 2, sum(blocks)
    take, drawn, pool = round(total * left / shards), [], total
    for count in blocks:
        # a multivariate draw is a chain of two-colour draws
        got = int(rng.hypergeometric(count, pool - count, take)) if take else 0
        drawn.append(got)
        take, pool = take - got, pool - count
    rest = [count - got for count, got in zip(blocks, drawn)]
    return np.concatenate([split_blocks(drawn, left, rng), split_blocks(rest, shards - left, rng)])


def plan_sources(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    shards: int = 16,
    block_words: int = 20_000,
    seed: int = 7,
) -> pa.Table:
    """Target, blocks and quotas of every source, whose sizes in words are given by name.

    ``_cuts`` holds how many of the source's blocks go to the first shard, to the first two, and so on.
    Blocks get larger than ``block_words`` where there would be more than half a billion.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    words = [sizes[name] for name in names]
    targets = word_targets(words, [weights[k % len(weights)] for k in range(len(names))], share, most)
    block = max(block_words, sum(targets) / _MOST_BLOCKS)
    blocks = [max(1, round(t / block)) if t else 0 for t in targets]
    rng = np.random.default_rng(seed)
    cuts = np.cumsum(split_blocks(blocks, shards, rng), axis=0).T.tolist() if names else []
    steps, shifts = [], []
    for count in blocks:
        steps.append(next(s for s in range(int(rng.integers(1, max(2, count))), 2 * count + 3) if np.gcd(s, max(1, count)) == 1))
        shifts.append(int(rng.integers(0, max(1, count))))
    before = [0] + np.cumsum(words).tolist()[:-1] if names else []
    kinds = {"_source": pa.string(), "source_size": pa.int64(), "_before": pa.int64(), "target": pa.float64(), "_blocks": pa.int64(), "_step": pa.int64(), "_shift": pa.int64(), "_cuts": pa.list_(pa.int64())}
    columns = (names, words, before, targets, blocks, steps, shifts, cuts)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], list(kinds))


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    shards: int = 16,
    block_words: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """Draw every document's copies and their places in the mix.

    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``draws``, an array with one
    ``(shard, key)`` per copy taken: the shard it goes to and the key that
    orders that shard.  Sources in order of name, NULL last, take the
    ``weights`` in turn.  A document is taken at most ``most`` times, in whole.
    The same input and seed give the same mix.  Documents without words, and
    all documents of an empty table, are drawn for no shard.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(size).cast("long").alias("size")).checkpoint()
    found = rows.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words")).collect()
    plan = plan_sources({r["source"]: r["words"] for r in found}, weights, share, most, shards, block_words, seed)
    # from an Arrow table, which needs no Python workers
    plan = docs.sparkSession.createDataFrame(plan)

    shuffled = rows.withColumn("_key", F.xxhash64("doc_id", F.lit(seed)))
    placed = running_totals(shuffled, [F.col("source").asc_nulls_last(), F.col("_key"), F.col("doc_id"), F.col("size")], {"_start": "size"})
    joined = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    # where the middle of each copy lies in the source's repeated order
    middle = F.col("_start") - F.col("_before") + F.col("size") / 2
    copies = F.array(*[F.struct(F.lit(k).alias("copy"), (middle + F.col("source_size") * k).alias("at")) for k in range(most)])
    taken = F.filter(copies, lambda c: (F.col("size") > 0) & (c["at"] < F.col("target")))

    def draw(copy):
        block = F.least(F.floor(copy["at"] * F.col("_blocks") / F.col("target")), F.col("_blocks") - 1)
        place = F.pmod(block * F.col("_step") + F.col("_shift"), F.col("_blocks"))
        return F.struct(
            F.size(F.filter("_cuts", lambda cut: cut <= place)).alias("shard"),
            F.xxhash64("doc_id", copy["copy"], F.lit(seed + 1)).alias("key"),
        )

    return joined.select("doc_id", "size", "source", "source_size", "target", F.transform(taken, draw).alias("draws"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes it.

    ``mix`` comes from ``mix_sources``.  A row without an id cannot be matched to its draws and stays once.
    """
    times = "_times"
    while times in docs.columns:
        times += "_"
    copies = mix.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.size("draws")).alias(times)).checkpoint()
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    taken = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce(times, F.lit(0)))
    repeated = docs.join(copies, "doc_id", "left").withColumn(times, F.explode(F.array_repeat(F.lit(1), taken)))
    return repeated.select(docs.columns)


def write_shards(docs: DataFrame, mix: DataFrame, path: str) -> None:
    """Write the mixed documents to a new folder ``path``, with one subfolder ``mix_shard=<number>`` for each shard.

    ``mix`` comes from ``mix_sources``.  A document stands in a shard as often as it was drawn for it, and
    the files of a shard hold their documents in the order of the draws' random keys.  All columns of ``docs`` are
    kept.  Rows without an id were never drawn by it and are left out.
    """
    drawn = mix.select("doc_id", F.explode("draws").alias("_draw")).distinct()
    placed = docs.join(drawn, "doc_id").select(*docs.columns, F.col("_draw.shard").alias("mix_shard"), F.col("_draw.key").alias("_key"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(partitions, "mix_shard", "_key").sortWithinPartitions("mix_shard", "_key")
    ordered.drop("_key").write.partitionBy("mix_shard").parquet(path)
