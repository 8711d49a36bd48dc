"""Periodic stretches against a comparison of all distances; the words are invented."""

import random

import numpy as np

from cargolens.llm.periods import collapse_runs, find_runs


def all_runs(words, least_length=6, least_exponent=4):
    found = {}
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_matches_all_distances():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            if len(words) > 8:
                start, period = rng.randrange(len(words) - 6), rng.randint(1, 7)
                for i in range(start + period, min(len(words), start + period * rng.randint(2, 7))):
                    words[i] = words[i - period]
        assert find_runs(np.array(words, np.int64)) == all_runs(words)
        assert find_runs(np.array(words, np.int64), 3, 2) == all_runs(words, 3, 2)


def test_texts_collapse_to_one_period(spark, empty_table):
    assert collapse_runs(empty_table).count() == 0
    loop = "la la la\tla la la la"
    rows = [(1, f"it goes {loop} and ends", "x"), (2, None, "x"), (3, " \n", "x"), (None, "One one One one", "x"), (1, "a b " * 40_000, "x"), (5, "é é " * 6, "x")]
    got = [(r.doc_id, [tuple(s) for s in r.runs], r.collapsed) for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()]
    assert sorted(got, key=lambda r: (r[0] or 0, r[2])) == sorted([
        (1, [(2, 7, 1)], "it goes la and ends"), (2, [], ""), (3, [], ""), (None, [], "One one One one"),
        (1, [(0, 80_000, 2)], "a b"), (5, [(0, 6, 1)], "é é")], key=lambda r: (r[0] or 0, r[2]))
