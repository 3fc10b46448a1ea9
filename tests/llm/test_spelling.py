"""Spelling groups against brute force.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from starmart.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_near_words_are_those_of_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabcdé") for _ in range(rng.randint(7, 9))) for _ in range(150)}
    for word in sorted(words):
        at, new = rng.randrange(len(word)), rng.choice("abcdeÿ")
        words |= {word[:at] + new + word[at:], word[:at] + new + word[at + 1 :], word[::-1]}
    ordered = sorted(words)
    found = spelling.near_words(spark.createDataFrame([(w, 1) for w in ordered], "word string, n long")).collect()
    want = {(a, b) for a in ordered for b in ordered if a < b and one_edit(a, b)}
    assert {(r["a"], r["b"]) for r in found} == want and len(found) == len(want) > 300


def test_words_are_runs_of_letters(spark):
    texts = ["Window-WINDOWS windows2window Éclairs éclairs élèves…", None, "", "x" * 100_000, "window\nmirrors", "window\nmirrors"]
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t in enumerate(texts)], SCHEMA)
    want = Counter(
        w for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w := re.sub("[A-Z]", lambda m: m[0].lower(), run)) >= 7
    )
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == want


def test_rare_words_point_to_their_usual_form(spark):
    counts = {"morning": 5000, "mornin": 9, "morningg": 500, "mornings": 500, "moorning": 3, "mooorning": 2, "elephant": 2, "elephants": 19, "garden": 1, "gardens": 1}
    counts |= {"windows": 200, "windowx": 20, "winowx": 2, "winowxx": 2}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items() if len(w) >= 7], "word string, n long")
    got = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(rows).collect()}
    assert "gardens" not in got  # it occurs once
    assert got["morningg"] == ("morning", "morning", 2, 5000) and got["morning"] == (None, "morning", 3, None)
    assert got["moorning"] == ("morning", "morning", 2, 5000) and got["mooorning"] == (None, "mooorning", 1, None)
    assert got["elephant"] == (None, "elephant", 1, None)  # nine and a half times are not ten
    assert got["windowx"] == ("windows", "windows", 1, 200) and got["winowxx"] == (None, "winowxx", 0, None)


def test_chains_of_forms_lead_to_the_last(spark):
    rows = [("aaaaaaa", 10**6), ("aaaaaab", 10**5), ("aaaaabb", 10**4), ("aaaabbb", 10**3), ("aaabbbb", 100), ("aabbbbb", 10)]
    got = {r["word"]: (r["form"], r["root"]) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["aabbbbb"] == ("aaabbbb", "aaaaaaa") and all(root == "aaaaaaa" for _, root in got.values())
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
