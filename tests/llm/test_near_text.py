"""Near-duplicate groups against a comparison of all pairs."""

import re

import pytest

from cargolens.llm import near_text


def brute_force(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        parent[i] = i

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


@pytest.mark.parametrize("full_key", [16, 3])
def test_groups_equal_all_pairs(document_table, documents, monkeypatch, full_key):
    monkeypatch.setattr(near_text, "FULL_KEY", full_key)
    found = near_text.near_duplicates(document_table, shingle_words=4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}
    assert got == brute_force([r[:2] for r in documents], 4, 80)
    assert found.columns == ["doc_id", "text", "source", "n_shingles", "component_id", "kept"]


def test_odd_rows(spark, empty_table):
    assert near_text.near_duplicates(empty_table).count() == 0
    same = "one long enough text to have some shingles in it"
    rows = [(None, same, 1), (4, same, 2), (4, same, 3), (2, None, 4), (None, "", 5), (9, same + " more", 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted(near_text.near_duplicates(table).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(None, 4, False), (4, 4, True), (4, 4, True), (2, 2, True), (None, None, True), (9, 4, False)],
                                             key=lambda r: f"Row(doc_id={r[0]}, component_id={r[1]}, kept={r[2]})")
