"""The language-model data operators against brute force, exact round trips and held-out labels.

Texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import decontaminate, fingerprints, language, mixing, quality, repeats, shards, simhash, text, tokens, toxicity
from starmart.llm.folds import held_out

SCHEMA = "doc_id long, text string, lang string, source string, value string, size string, shard string"
WORDS = "river stone garden window silver morning letter bridge winter orange music paper candle forest island".split()


def prose(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and long texts, repeated rows, and columns that clash with the operators' own."""
    rows = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, " \n\t "), (6, prose(2, 5000)), (7, prose(7)), (7, prose(7)), (8, "a"), (None, prose(3)), (None, None)]
    return spark.createDataFrame([(i, t, None, None, "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_word_and_shingle_hashes_do_not_depend_on_place():
    data, offsets = text.utf8(pa.array(["one two  three", None, "two", "\tthree one two three"]))
    start, end, first = text.words(data, offsets)
    found = [bytes(data[a:b]).decode() for a, b in zip(start, end)]
    assert found == "one two three two three one two three".split() and first.tolist() == [0, 3, 3, 4, 8]
    hashes = text.slice_hashes(data, start, end)
    assert len(set(zip(found, hashes.tolist()))) == 3 == len(set(hashes.tolist()))
    owner, begin, value = text.shingles(hashes, first, 3)
    assert owner.tolist() == [0, 2, 3, 3] and begin.tolist() == [0, 3, 4, 5] and value[0] == value[3]


def test_masks_hide_every_small_difference():
    for distance in (1, 2, 3, 4):
        masks = simhash.covering_masks(distance)
        for _ in range(3000):
            flips = sum(1 << b for b in random.sample(range(64), distance))
            assert any(not flips & mask for mask in masks)


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_near_links_join_what_brute_force_joins(spark, distance, crowded):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centres for _ in range(9)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), distance, crowded).collect()

    def groups(pairs):
        label = {v: v for v in values}

        def root(v):
            while label[v] != v:
                v = label[v]
            return v

        for a, b in pairs:
            label[root(a)] = root(b)
        return {frozenset(w for w in values if root(w) == root(v)) for v in values}

    near = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= distance]
    assert groups(links) == groups(near)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = simhash.near_duplicates(odd)
    rows = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found.collect()}
    of = {i: (f, c) for i, f, c in rows if i is not None}
    assert found.count() == odd.count() and of[1] == of[2] and of[2][1] == 1
    assert of[3] == of[4] == of[5] == ("0" * 16, 3)
    kept = simhash.keep_one_per_group(odd, found)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == [1, 3, 6, 7, 8]
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_estimate_containment(spark, odd):
    long, part = prose(11, 4000), prose(12, 300)
    rows = spark.createDataFrame([(1, long, long.upper()), (2, long + " " + part, part), (3, long, part), (4, None, ""), (5, None, part)], "id long, a string, b string")
    found = fingerprints.fingerprint_columns(rows, ["id"], {"fa": "a", "fb": "b"}, {"near": ("a", "b")})
    got = {r["id"]: r for r in found.collect()}
    assert got[1]["fa"] == got[1]["fb"] and got[1]["near"] == 1
    assert got[2]["near"] > 0.95 and got[3]["near"] < 0.05 and got[4]["near"] == 1 and got[5]["near"] == 0


def test_short_copies_are_found_in_long_texts(spark):
    rows = []
    for k in range(100):
        words = prose(800 + k, 3000).split()
        rows.append((k, " ".join(words), " ".join(words[k * 9 : k * 9 + 10])))
    df = spark.createDataFrame(rows, "id long, a string, b string")
    found = fingerprints.fingerprint_columns(df, ["id"], {"f": "b"}, {"near": ("a", "b")}).collect()
    assert {r["near"] for r in found} == {1.0}


def test_shards_are_contiguous_and_balanced(spark, empty):
    rng = random.Random(4)
    sizes = [rng.choice([1, 5, 80, 400]) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    got = sorted(shards.balanced_shards(rows, [F.col("doc_id")], 7).select("doc_id", "size", "shard", "slot").collect())
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for k in range(7):
        own = [r for r in got if r["shard"] == k]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(sizes) / 7) <= 400
    assert shards.balanced_shards(empty.select("doc_id", F.lit(1).alias("size")), [F.col("doc_id")], 7).count() == 0


def test_splitting_tree_keeps_every_quota():
    parts = mixing.split_blocks([50, 0, 7, 200], 6, np.random.default_rng(1))
    assert parts.sum(0).tolist() == [50, 0, 7, 200] and (parts >= 0).all()
    assert max(parts.sum(1)) - min(parts.sum(1)) <= 3


def test_targets_are_capped_and_shared_again():
    targets = mixing.word_targets([100, 1000, 1000, 0], [5, 2, 1, 5], 1.0, 2)
    assert targets[0] == 200 and targets[3] == 0 and sum(targets) == pytest.approx(2100)
    assert targets[1] == pytest.approx(2 * targets[2])


def test_mix_comes_near_its_targets(spark, odd, empty):
    rows = [(k, ["a", "b", "c", None][k % 4 if k % 3 else 0], 20 + k % 50) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(docs, shards=4, block_words=500)
    got = mix.select("source", "target", (F.col("size") * F.size("draws")).alias("taken")).toPandas()
    for _, own in got.groupby("source", dropna=False):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], abs=140)
    places = mix.select(F.explode("draws.shard").alias("shard")).groupBy("shard").count().collect()
    assert sorted(r["shard"] for r in places) == [0, 1, 2, 3]
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(docs, shards=4, block_words=500).collect()))
    sized = odd.withColumn("size", F.length("text"))
    assert mixing.mix_sources(sized).count() == odd.count()
    clashing = odd.withColumn("_times", F.lit(1))
    assert mixing.repeat_documents(clashing, mixing.mix_sources(sized)).columns == clashing.columns
    assert mixing.mix_sources(empty).count() == 0


def test_written_shards_meet_every_quota(spark, scratch):
    docs = spark.createDataFrame([(k, "abc"[k % 7 % 3], 20 + k % 50, "x") for k in range(6000)], "doc_id long, source string, size long, shard string")
    settings = {"shards": 4, "block_words": 2000}
    sizes = {r["source"]: r["words"] for r in docs.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    mix = mixing.mix_sources(docs, **settings)
    mixing.write_shards(docs, mix, f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix")
    got = {(r["source"], r["mix_shard"]): r["words"] for r in written.groupBy("source", "mix_shard").agg(F.sum("size").alias("words")).collect()}
    for plan in mixing.plan_sources(sizes, **settings).to_pylist():
        quotas = np.diff([0, *plan["_cuts"]])
        assert quotas.sum() == plan["_blocks"]
        for shard, quota in enumerate(quotas):
            # each end of a block may lie up to half a document off
            assert got.get((plan["_source"], shard), 0) == pytest.approx(quota * plan["target"] / plan["_blocks"], abs=70 * int(quota))
    assert written.count() == mix.agg(F.sum(F.size("draws"))).first()[0]
    assert sum(mixing.plan_sources({"a": 10**16, "b": 10**15}).column("_blocks").to_pylist()) <= 10**9


@pytest.mark.parametrize("ends", [[1], [3, 3, 9], list(range(1, 3000, 7)), [5, 10**6, 10**6 + 1]])
def test_boundaries_round_trip(ends):
    held = tokens.Boundaries(len(ends), *tokens.encode_boundaries(np.array(ends, np.int64)))
    assert held.all().tolist() == ends and [held.select(k) for k in range(len(ends))] == ends


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    strange = ["It's l'eau, don't!", "a <|endoftext|> b", "İK ÅΣς é 中文…", "x" * 300, "A\x1fb c 12½"]
    docs = odd.unionByName(spark.createDataFrame([(100 + k, t, None, None, None, None, None) for k, t in enumerate(strange)], SCHEMA))
    tokens.write_tokens(docs, path, f"{scratch}/ids")
    got = sorted(tokens.read_documents(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    want = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    whole, start = tokens.WordIds(path, 1)._whole, 0
    for row, (key, value) in zip(got, want, strict=True):
        ids = whole.encode(value, add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (key, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_alignment_matches_plain_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, passages = rng.integers(1, 6, 9).astype(np.uint64), rng.integers(1, 6, (4, 14)).astype(np.uint64)
        score, _ = decontaminate.align(item, passages)
        for row, got in zip(passages, score):
            best, table = 0, np.zeros((len(item) + 1, len(row) + 1), int)
            for i, a in enumerate(item, 1):
                for j, b in enumerate(row, 1):
                    table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
                    best = max(best, table[i, j])
            assert got == best / (2 * len(item))


def test_copies_of_benchmark_items_are_found(spark, odd, empty):
    item = prose(50, 40)
    words = item.split()
    edited = " ".join("changed" if k % 9 == 8 else w for k, w in enumerate(words) if k % 13 != 12)
    rows = [(20, prose(21, 300) + " " + item + " " + prose(22, 300)), (21, prose(23, 200) + " " + edited.upper()), (22, prose(24, 800)), (23, " ".join(words[:8]) + " " + prose(25))]
    docs = odd.unionByName(spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA))
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, prose(60, 30))], "item_id long, text string")
    found = decontaminate.contaminated_passages(docs, benchmark)
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    assert set(got) == {(20, 5), (21, 5)} and got[20, 5] == 1 and 0.5 < got[21, 5] < 1
    assert decontaminate.remove_contaminated(docs, found).count() == docs.count() - 2
    assert decontaminate.contaminated_passages(empty, benchmark).count() == 0
    assert decontaminate.contaminated_passages(docs, benchmark.where("false")).count() == 0


def test_edited_copies_are_found_however_common_they_are(spark):
    words = prose(50, 40).split()
    edited = " ".join("changed" if k % 9 == 8 else w for k, w in enumerate(words))
    rows = [(0, " ".join(words)), *((k, f"{prose(100 + k)} {edited} {prose(200 + k)}") for k in range(1, 31))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in decontaminate.contaminated_passages(docs, benchmark).collect()}
    assert set(found) == set(range(31)) and found[0] == 1 and all(0.8 < found[k] < 0.9 for k in range(1, 31))


def test_items_shorter_than_a_seed_are_found_inside_texts(spark):
    docs = spark.createDataFrame([(1, "so the amber fox sleeps here all day"), (2, "the amber cat and the fox sleeps"), (3, "Amber FOX sleeps"), (4, "fox")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "amber fox sleeps"), (2, "cat"), (3, "fox sleeps here all day")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["score"]) for r in decontaminate.contaminated_passages(docs, benchmark).collect()}
    assert found == {(1, 1, 1), (3, 1, 1), (2, 2, 1), (1, 3, 1)}


def test_copies_with_every_fifth_word_changed_are_found(spark):
    items = {k: prose(300 + k, 25 + k) for k in range(60)}
    changed = lambda t, k: " ".join(f"other{i}" if i % 5 == k % 5 else w for i, w in enumerate(t.split()))
    docs = spark.createDataFrame([(k, f"{prose(400 + k)} {changed(t, k)} {prose(500 + k)}") for k, t in items.items()], "doc_id long, text string")
    found = decontaminate.contaminated_passages(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in items}


def test_ordinary_words_are_no_leaks(spark):
    docs = spark.createDataFrame([(k, f"{prose(k, 30)} the end" + " of amber foxes" * (k == 7)) for k in range(60)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "The"), (2, "the end"), (3, "amber foxes"), (4, prose(9, 30))], "item_id long, text string")
    found = decontaminate.contaminated_passages(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(7, 3), (9, 4)}
    assert decontaminate.remove_contaminated(docs, found).count() == 58


def test_no_alignment_scores_above_its_bound():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, passage = rng.integers(1, 30, 20).astype(np.uint64), rng.integers(1, 30, 35).astype(np.uint64)
        assert decontaminate.align(item, passage[None])[0][0] <= decontaminate.most_score(item, passage)


def test_repeated_passages_are_cut_with_offsets_kept(spark, odd, empty):
    shared = ". ".join(prose(70 + k, 12)[:-1].capitalize() for k in range(6)) + "."
    licence = "All rights are reserved by the author."
    rows = [(30, f"{prose(31)}\n{shared}\n{licence}"), (31, f"{prose(32)}\n{shared}\n{prose(33)}"), (32, f"{prose(34)}\n{licence}")]
    docs = odd.where("doc_id > 2").unionByName(spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA))
    found = repeats.repeated_passages(docs)
    (row,) = found.collect()
    source = dict(rows)[31]
    assert row["doc_id"] == 31 and row["first_doc_ids"] == [30] and source[row["start"] : row["stop"]].strip() == shared
    left = {r["doc_id"]: r for r in repeats.remove_passages(docs, found).where("doc_id >= 30").collect()}
    assert left[30]["text"] == dict(rows)[30] and shared not in left[31]["text"]
    assert "".join(source[a:b] for a, b in left[31]["kept_spans"]) == left[31]["text"]
    assert repeats.repeated_passages(empty).count() == 0


def test_texts_without_spaces_repeat_too(spark):
    rng = random.Random(6)
    chinese = "".join(rng.choice("山水火木金土日月人口手足") + "。" * (k % 17 == 16) for k in range(400))
    docs = spark.createDataFrame([(1, chinese, "x"), (2, chinese, "x"), (3, chinese[::-1], "x")], "doc_id long, text string, kept_spans string")
    found = repeats.repeated_passages(docs)
    assert [(r["doc_id"], r["start"], r["stop"]) for r in found.collect()] == [(2, 0, len(chinese))]
    left = repeats.remove_passages(docs, found)
    assert left.columns == docs.columns and left.where("doc_id = 2").first()["text"] == ""


def test_models_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    lang = language.identify_languages(docs, language.train(docs)).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert lang.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    for scored, label in ((quality.score_quality(docs, quality.train_ranking(docs, labels)), "quality"), (toxicity.score_toxicity(docs, labels), "toxic")):
        right = scored.join(labels, "doc_id").where("held_out").agg(F.avg((F.col(label) == F.col("predicted")).cast("double"))).first()[0]
        assert right > 0.95, label


def test_models_on_odd_rows_and_without_labels(spark, odd, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd, empty):
        lang = language.identify_languages(docs, language.train(docs)).collect()
        assert len(lang) == docs.count() and {r["lang_pred"] for r in lang} <= {"und"}
        good = quality.score_quality(docs, quality.train_ranking(docs, labels)).collect()
        assert {r["predicted"] for r in good} <= {1} and len(good) == docs.count()
        assert quality.keep_good(docs, None).count() == docs.count()
        assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()} <= {0}


def test_quality_is_learned_from_every_labelled_document(spark):
    # made-up texts and labels; as many documents pass the cut as are labelled good, which only holds if all are ranked
    part = F.transform(F.sequence(F.lit(1), 20 + F.col("doc_id") % 31), lambda k: F.substring(F.md5(F.concat_ws("-", "doc_id", k)), F.lit(1), (2 + (k * k + F.col("doc_id")) % 29).cast("int")))
    docs = spark.range(32_000).withColumnRenamed("id", "doc_id").withColumn("text", F.concat_ws(" ", part))
    labels = docs.select("doc_id", (F.crc32(F.concat(F.lit("q"), "doc_id").cast("binary")) % 3 == 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, quality.train_ranking(docs, labels)).join(labels, "doc_id").where("NOT held_out")
    assert scored.agg(F.count(F.lit(1)) > 23_000, F.sum("predicted") - F.sum("quality")).first() == (True, 0)


def test_quality_is_learned_from_one_pair(spark):
    docs = spark.createDataFrame([(k, prose(k) if k % 2 else "!! ?? !!") for k in range(8)], "doc_id long, text string")
    labels = docs.where(~held_out(F.col("doc_id"))).withColumn("quality", F.col("doc_id") % 2)
    one = labels.groupBy("quality").agg(F.min("doc_id").alias("doc_id"))
    assert {(r["doc_id"] % 2, r["predicted"]) for r in quality.score_quality(docs, quality.train_ranking(docs, one)).collect()} == {(0, 0), (1, 1)}


def test_rare_toxic_words_find_their_examples(spark):
    # made-up words mark the toxic texts; each stands in four labelled ones
    marks = [f"{a}{b}zk" for a in ("vor", "mip", "tals", "gru", "neb") for b in ("ax", "ulf", "ody", "irn", "esh")]
    rows = [(k, f"{prose(k)} {marks[k % 25]} {prose(1000 + k)}" if k < 150 else prose(k, 120), int(k < 150)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 100 OR doc_id >= 200").select("doc_id", "toxic")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs.select("doc_id", "text"), labels).where("doc_id >= 100 AND doc_id < 200").collect()}
    assert all(found[k]["evidence"] for k in range(100, 200))
    assert sum(found[k]["predicted"] for k in range(100, 150)) >= 45 and sum(found[k]["predicted"] for k in range(150, 200)) <= 5


def test_index_finds_the_nearest_examples_exactly():
    rng = np.random.default_rng(8)
    dense = np.where(rng.random((700, 40)) < 0.1, rng.random((700, 40)), 0)
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.ExampleIndex([(k, k % 2, 1.0, {int(t): float(row[t]) for t in np.flatnonzero(row)}) for k, row in enumerate(dense)], 40)
    for row in dense[:50]:
        term = np.flatnonzero(row)
        cosine, found = index.nearest(term, row[term].astype(np.float32), 9)
        assert np.allclose(cosine, np.sort(dense @ row)[::-1][:9], atol=1e-5) and len(set(found)) == 9


def test_block_search_equals_comparing_with_every_example():
    # texts of five topics, so most blocks can be skipped; every tenth example is a copy of another
    rng = np.random.default_rng(5)
    rows = [np.unique(np.r_[rng.choice(400, 12) + 400 * (k % 5), rng.choice(2000, 3), rng.choice(8, 4)]) for k in range(900)]
    rows = [rows[k - 1] if k % 10 == 9 else r for k, r in enumerate(rows)]
    full = np.zeros((900, 2000), np.float32)
    for k, r in enumerate(rows):
        full[k, r] = 1 + r % 7
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    index = toxicity.ExampleIndex([(k, k % 2, 1.0, dict(zip(r.tolist(), full[k, r].tolist()))) for k, r in enumerate(rows)], 2000)
    offsets = np.r_[0, np.cumsum([len(r) for r in rows])]
    found = index.search(np.concatenate(rows), np.concatenate([full[k, r] for k, r in enumerate(rows)]), offsets, 15, range(900))
    for k, (cosine, row) in enumerate(found):
        all_cosines = full @ full[k]
        all_cosines[k] = 0
        assert np.allclose(cosine, np.sort(all_cosines)[::-1][:15], atol=1e-5)
        assert np.allclose(all_cosines[index.ids[row]], cosine, atol=1e-5) and k not in index.ids[row]


def test_terms_are_found_in_the_vocabulary():
    rng = np.random.default_rng(6)
    for size in (0, 1, 2, 1000):
        known = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        asked = np.r_[known, rng.integers(0, 1 << 64, 500, dtype=np.uint64), np.uint64(0)]
        at, found = toxicity.Vocabulary(known).find(asked)
        assert found.tolist() == np.isin(asked, known).tolist() and (known[at[found]] == asked[found]).all()
