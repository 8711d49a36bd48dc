"""Removal of passages that earlier documents have."""

import random

from cargolens.llm.passages import remove_repeated_passages
from tests.llm.conftest import prose


def test_pasted_passages_stay_once(spark):
    rng = random.Random(8)
    shared = " ".join(prose(rng, 60))
    alone = [" ".join(prose(rng, 80)) for _ in range(12)]
    rows = [(i, f"{t[:100]} {shared} {t[100:]}" if i % 3 == 1 else t) for i, t in enumerate(alone)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans = got[i].removed_spans
        left, at = "", 0
        for s in spans:
            left, at = left + text[at:s.start], s.end
        assert left + text[at:] == got[i].text
        if i % 3 == 1 and i > 1:
            assert sum(s.end - s.start for s in spans) > 0.6 * len(shared)
            assert text[spans[0].start:spans[-1].end].strip() in shared
        else:
            assert spans == [] and got[i].text == text


def test_odd_rows(spark, documents, document_table, empty_table):
    assert remove_repeated_passages(empty_table).count() == 0
    got = {r.doc_id: r.text for r in remove_repeated_passages(document_table).collect()}
    assert len(got) == len(documents)
    assert [got[i] for i, t, _ in documents if not t or t.isspace()] == [t for _, t, _ in documents if not t or t.isspace()]
    assert got[3] == documents[3][1]
    line = " ".join(f"word{i}" for i in range(30))
    rows = [(5, line + "\nend", 1), (None, line, 2), (3, f"{line}.\n{line.upper()}", 3), (5, "start " + line, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, digest long")
    got = {r.digest: r.text for r in remove_repeated_passages(table).collect()}
    assert got[3].strip() == line + "." and not got[2].strip() and len(got[1]) < 20 and len(got[4]) < 60


def test_every_passage_of_fifty_words_is_found(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    shared = [words(51) for _ in range(200)]  # made-up words without marks between them
    rows = [(i, f"{words(20)} {shared[i % 200]} {words(20)}") for i in range(400)]
    got = {r.doc_id: r.removed_spans for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(400) if got[i]] == list(range(200, 400))
    assert all(got[i][0].end - got[i][0].start >= len(shared[0]) for i in range(200, 400))


def test_short_lines_stay_once(spark):
    rows = [(1, "* Share this page!\nOne story."), (2, "Another story.\n* Share this page!\n\n  - Its end, to share this page"), (3, "* share this page")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), short_lines=True).collect()}
    assert got == {1: rows[0][1], 2: "Another story.\n\n  - Its end, to share this page", 3: ""}


def test_scripts_without_spaces(spark):
    rng = random.Random(6)
    for low, high, mark in ((0x4E00, 0x9FFF, "。"), (0x3042, 0x3093, "、"), (0x0E01, 0x0E2E, "")):  # random characters, not real text
        text = lambda n: "".join(chr(rng.randint(low, high)) for _ in range(n))
        shared = text(40) + mark + text(40)
        rows = [(i, text(30) + mark + shared + mark + text(30)) for i in range(3)]
        got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got[0].text == rows[0][1]
        assert all(len(got[i].removed_spans) == 1 and 58 <= len(got[i].text) <= 62 for i in (1, 2))
