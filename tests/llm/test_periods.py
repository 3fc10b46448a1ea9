"""Run detection against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import periods


def brute_force(codes, least_words, least_times):
    """Every stretch, by walking along each distance; the smallest distance of equal stretches is the period."""
    found = {}
    for q in range(1, len(codes) // least_times + 1):
        i = 0
        while i + q < len(codes):
            if codes[i] == codes[i + q]:
                j = i
                while j + q < len(codes) and codes[j] == codes[j + q]:
                    j += 1
                if j + q - i >= max(least_words, least_times * q):
                    found.setdefault((i, j + q - i), q)
                i = j
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("least_words, least_times", [(24, 3), (6, 2), (10, 4)])
def test_runs_are_those_of_brute_force(least_words, least_times):
    rng = random.Random(least_words)
    for _ in range(600):
        codes = []
        while len(codes) < rng.randint(1, 150):
            codes += [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 2, 3, 4, 9])
            if rng.random() < 0.3:
                codes += codes[-rng.randint(1, 30) :]
        got = periods.find_runs(np.array(codes, np.uint64), least_words, least_times)
        assert got == brute_force(codes, least_words, least_times), codes


def test_shared_lengths_of_sorted_suffixes():
    codes = np.array([3, 1, 3, 1, 3, 2, 3, 1])
    order, shared = periods.sort_suffixes(codes)
    suffixes = sorted(range(8), key=lambda k: codes[k:].tolist())
    assert order.tolist() == suffixes
    for k in range(1, 8):
        a, b = codes[order[k - 1] :].tolist(), codes[order[k] :].tolist()
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_texts_are_cut_down_to_one_period(spark):
    line = "the same eight words stand on every line"
    long = " ".join(["ha"] * 200_000)
    rows = [(1, f"First  words.\n{(line + chr(10)) * 5}Last words."), (2, None), (3, ""), (4, " \t\n"), (5, long), (5, long), (6, f"{line} {line}"), (None, "a b")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, runs string, collapsed string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (1, [(2, 40, 8)], f"First words. {line} Last words."),
            (2, [], ""),
            (3, [], ""),
            (4, [], ""),
            (5, [(0, 200_000, 1)], "ha"),
            (5, [(0, 200_000, 1)], "ha"),
            (6, [], f"{line} {line}"),
            (None, [], "a b"),
        ],
        key=str,
    )
    assert periods.periodic_runs(docs.where("false")).count() == 0
