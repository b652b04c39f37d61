"""Spelling groups against a comparison of all pairs."""

from collections import Counter

import numpy as np
import pytest

from triplake.llm.spelling import near_words, spelling_forms, word_occurrences


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = []
    for base in ("receive", "banana", "aaaaa", "häuser", "x" * 300, "straße"):
        words += [base] * 40
        for _ in range(25):  # misspellings made up for the test, some of them two edits away
            word = base
            for _ in range(int(rng.integers(1, 3))):
                at, letter = int(rng.integers(0, len(word) + 1)), str(rng.choice(list("abnxé")))
                word = [word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]][int(rng.integers(3))]
            words += [word] * int(rng.integers(1, 30))
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    got = spelling_forms(spark.createDataFrame([(w,) for w in words] + [(None,), ("one",)], "word string"), "word")
    assert {tuple(r) for r in got.collect()} == brute_force(counts)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Hello, WÖRLD! abcd naïve2Ёlysée"), (2, None), (3, ""), (1, "hello")], "id long, text string")
    got = sorted(tuple(r) for r in word_occurrences(docs, "text", "id").collect())
    assert got == [(1, "hello"), (1, "hello"), (1, "lysée"), (1, "naïve"), (1, "wÖrld")]


def test_no_words_and_slow_chains(spark):
    assert spelling_forms(spark.createDataFrame([], "word string"), "word").count() == 0
    with pytest.raises(ValueError):
        spelling_forms(spark.createDataFrame([], "word string"), "word", times=1)


def test_signs_are_never_broadcast(spark):
    words = spark.range(100).selectExpr("concat('word', id) AS word", "id AS n")
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
