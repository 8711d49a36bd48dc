"""Removal of strings that start earlier in the corpus, against a search of all strings; the texts are invented."""

import random

import pytest

from cargolens.llm.suffixes import remove_earlier_strings
from tests.llm.conftest import prose


def expected(rows, length):
    """Kept bytes of each ``(id, text)`` row by comparing every string with all earlier ones."""
    seen, out = set(), []
    for _, group in sorted({i: [t for j, t in rows if j == i] for i, _ in rows}.items(), key=lambda g: (g[0] is None, g[0] or 0)):
        new = set()
        for text in group:
            body, own = (text or "").encode(), set()
            gone = bytearray(len(body))
            for k in range(len(body) - length + 1):
                string = body[k:k + length]
                if string in seen or string in own:
                    gone[k:k + length] = b"\1" * length
                own.add(string)
            new |= own
            out.append(bytes(c for c, lost in zip(body, gone) if not lost))
        seen |= new
    return sorted(out)


@pytest.mark.parametrize("length", [57, 100])
def test_matches_a_search_of_all_strings(spark, documents, length):
    rng = random.Random(2)
    pool = "".join(prose(rng, 400))
    rows = [(i, t) for i, t, _ in documents]
    for i in range(60):  # cut anywhere, also inside characters' neighbours, and pasted at any offset
        a = rng.randrange(len(pool) - 200)
        rows.append((1000 + i % 50, "".join(prose(rng, rng.randint(0, 30))) + pool[a:a + rng.randint(40, 190)] + "".join(prose(rng, 9))))
    rows += [(None, pool), (None, pool), (7, rows[7][1]), (2000, "ab" * 300), (2001, "x" * (length - 1)), (2002, "x" * (length - 1))]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(4)
    got = remove_earlier_strings(table, length=length).collect()
    assert sorted(bytes(r.kept) for r in got) == expected(rows, length)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed_spans) for r in got)


def test_empty_table_and_long_text(spark, empty_table):
    assert remove_earlier_strings(empty_table).count() == 0
    rng = random.Random(3)
    long = "".join(rng.choices("abcdefgh ", k=900_000))
    rows = [(1, long), (2, long[500_000:500_150] + "!"), (3, long + "?")]
    got = {r.doc_id: bytes(r.kept) for r in remove_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: long.encode(), 2: b"!", 3: b"?"}


def test_rejects_short_strings(empty_table):
    with pytest.raises(ValueError):
        remove_earlier_strings(empty_table, length=20)
