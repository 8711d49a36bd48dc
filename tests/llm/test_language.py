"""Language identification on held-out texts; the two languages are made up for the test."""

import random

from cargolens.llm import language


def _text(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)).capitalize()


def test_held_out_texts_and_odd_rows(spark, empty_table):
    rng = random.Random(2)
    kinds = {"aa": ["the", "ing", "wh", "or"], "bb": ["ão", "que", "ré", "los"]}
    rows = [(i, _text(rng, kinds[k], rng.randint(5, 60)), k) for i in range(300) for k in kinds]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 200"))
    found = language.identify(table.where("doc_id >= 200"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert sum(r.rejected for r in found) <= 0.05 * len(found)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "123 !?", "x"), (4, "é", "x"), (5, "the " * 300_000, "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].rejected for i in (1, 2, 3))
    assert got[4].lang_pred in kinds and got[5].lang_pred == "aa" and got[5].score > 0.9
    # A text's prediction doesn't depend on the rows beside it.
    one, two = ({(r.doc_id, r.lang): r.score for r in language.identify(t, model).collect()} for t in (table.repartition(7), table.coalesce(1)))
    assert max(abs(one[k] - two[k]) for k in one) < 1e-9


def test_no_labels(spark, empty_table):
    model = language.train(empty_table.withColumnRenamed("source", "lang"))
    assert language.identify(empty_table, model).count() == 0
    assert language.identify(spark.createDataFrame([("some text",)], "text string"), model).first().lang_pred == "und"
