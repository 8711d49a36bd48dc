"""The corpus pipeline end to end on small tables; the texts are invented."""

import random

import pytest

from tests.llm.conftest import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(11)
    line = lambda n: " ".join(prose(rng, n)).replace("\n", "")
    item, shared = line(30), line(70)
    texts = [line(120) for _ in range(60)]
    texts[5], texts[6] = texts[4], texts[4].replace(" ", "\n", 2)
    texts[10] += " " + item
    for i in (20, 21, 22):
        texts[i] += " " + shared
    for i in (30, 31):
        texts[i] += "\nBack to top"
    texts += [None, "", "1 2 3"]
    spark.createDataFrame([(i, t, "xx", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {5, 6, 10, 60, 61, 62} & set(mixed)
    assert set(mixed) == set(range(60)) - {5, 6, 10}
    assert mixed[30].text == texts[30] and mixed[31].text.strip() == texts[31].removesuffix("\nBack to top").strip()
    assert len(mixed[21].text) < len(texts[21]) - 0.5 * len(shared) and mixed[20].text == texts[20] and mixed[21].n_chars == len(mixed[21].text)


def test_stages_keep_other_columns(spark, tmp_path):
    rng = random.Random(12)
    clashing = ["score", "kept", "n_words", "size", "block", "number", "shard", "removed_spans", "rank", "digest", "_rest", "place", "draws", "rejected"]
    rows = [(i, " ".join(prose(rng, 60)), "xx", "s", 1, *[f"{c} {i}" for c in clashing]) for i in range(30)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clashing)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, " ".join(prose(rng, 30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns[:len(docs.columns)] == docs.columns, name
        got = found.collect()
        assert got and all(r[c] == f"{c} {r.doc_id}" for r in got for c in clashing), name


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
