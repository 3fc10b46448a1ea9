"""The corpus pipeline from raw documents to token files.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.llm.queries import word_count


def prose(seed: int, count: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9))) for _ in range(count)) + "."


def test_copies_and_leaks_go_and_the_rest_is_mixed(spark, scratch):
    item = prose(999, 40)
    texts = {k: prose(k) for k in range(60)}
    texts |= {100 + k: prose(7) for k in range(20)}  # copies of document 7
    texts |= {200: f"{prose(200)} {item} {prose(201)}", 201: item.upper()}
    rows = [(k, t, "en", "web" if k % 3 else "books", len(t)) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    stages, kept = dict(corpus_pipeline.STAGES), docs
    for name in ("quality", "near duplicates", "decontamination"):
        kept = stages[name](spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))

    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in found} <= set(range(60))
    words = {r["doc_id"]: r["n"] for r in kept.select("doc_id", word_count(kept["text"]).alias("n")).collect()}
    # the mix takes one and a half times all words, and no document more than twice
    assert abs(sum(words[r["doc_id"]] for r in found) / sum(words.values()) - 1.5) < 0.1
    assert max(sum(r["doc_id"] == k for r in found) for k in words) == 2
    start = 0
    for row in sorted(found, key=lambda r: r["start"]):
        assert row["start"] == start
        start += row["n_tokens"]
