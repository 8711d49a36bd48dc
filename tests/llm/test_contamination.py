"""Benchmark hits against a search of every window in every text."""

import re

from cargolens.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1 if w else 0):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        out[i] = (len(own), len(hit), len(found), sorted(found), bool(hit))
    return out


def test_hits_equal_full_search(spark, document_table, documents):
    texts = [t for _, t, _ in documents]
    cut = lambda n, a, b: " ".join(texts[n].split()[a:b])
    long = [n for n, t in enumerate(texts[:60]) if len(words(t)) > 60]
    items = [(1, cut(long[0], 5, 40)), (2, "new words " + cut(long[1], 0, 10).upper()), (3, cut(long[2], 3, 12)), (4, cut(long[3], 7, 9)),
             (5, None), (6, "!?"), (7, cut(long[0], 20, 60)), (7, "one"), (10, cut(long[4], 1, 11)), (11, "x " * 40), (12, cut(long[0], 5, 40))]
    found = find_contamination(document_table, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, list(r["items"]), r.contaminated) for r in found.collect()}
    expected = brute_force([r[:2] for r in documents], items)
    assert got == expected
    assert sum(v[4] for v in expected.values()) > 10


def test_empty_tables(spark, document_table, empty_table):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(document_table, nothing).where("contaminated or n_hit > 0").count() == 0
    assert find_contamination(empty_table, nothing).count() == 0
