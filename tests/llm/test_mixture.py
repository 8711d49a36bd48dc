"""Source mixing: targets, quotas and repeatability."""

import numpy as np
import pytest

from cargolens.llm import mixture


def test_targets_are_shared_again_above_the_limit(spark):
    sources = spark.createDataFrame([(0, 10, 5.0), (1, 100, 2.0), (2, 100, 1.0), (3, 0, 5.0)], "n long, words long, weight double")
    got = {r.n: r.target for r in mixture.add_targets(sources, 1.5, 2).collect()}
    assert got == pytest.approx({0: 20, 1: 590 / 3, 2: 295 / 3, 3: 0})
    full = mixture.add_targets(sources, 3.0, 2).collect()  # more than all limits together
    assert {r.n: r.target for r in full} == {0: 20, 1: 200, 2: 200, 3: 0}


def test_split_keeps_quotas_and_evens_shards():
    quotas = np.array([100, 7, 0, 31])
    shards = mixture.split_quotas(quotas, 9, np.random.default_rng(1))
    assert (shards.sum(0) == quotas).all() and shards.min() >= 0 and np.ptp(shards.sum(1)) <= 1


def test_draws_meet_targets_and_repeat(spark, monkeypatch, document_table, documents):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 200)
    monkeypatch.setattr(mixture, "BLOCKS_PER_SHARD", 4)
    found = mixture.assign_draws(document_table).toPandas()
    assert len(found) == len(documents)
    assert list(found["size"]) == [len((t or "").split()) for t in found.text]
    taken = found["size"] * found.draws.map(len)
    for _, own in found.assign(taken=taken).groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs(own.taken.sum() - own.target.iloc[0]) <= max(own["size"].max() / 2, 1)
    assert found.draws.map(len).max() <= 2
    again = mixture.assign_draws(document_table.repartition(2)).toPandas()
    key = lambda t: sorted((i, sorted(map(tuple, d))) for i, d in zip(t.doc_id, t.draws))
    assert key(found) == key(again)
    mixed = mixture.mix_sources(document_table)
    assert mixed.columns == ["doc_id", "text", "source", "shard"]
    assert mixed.count() == found.draws.map(len).sum()


def test_more_sources_than_lots(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 40)
    monkeypatch.setattr(mixture, "BLOCKS_PER_SHARD", 4)
    rows = [(i, "w " * (i % 5 + 1), f"site{i % 300:03}" if i % 3 else "big") for i in range(1500)]
    found = mixture.assign_draws(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    found["taken"] = found["size"] * found.draws.map(len)
    by_source = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"), longest=("size", "max"))
    assert ((by_source.taken - by_source.target).abs() <= (by_source.longest / 2).clip(lower=1)).all()
    weights = np.resize([5.0, 2, 1], len(by_source))
    level = (by_source.target / weights)[by_source.target < 2 * by_source["size"]]
    assert level.max() == pytest.approx(level.min())
    assert by_source.target.sum() == pytest.approx(1.5 * found["size"].sum())
    shards = found.explode("draws").dropna(subset="draws")
    shards = shards.groupby(shards.draws.map(lambda d: d["shard"]))["size"].sum()
    assert len(shards) > 20 and shards.max() < 6 * shards.mean()


def test_empty(empty_table):
    assert mixture.mix_sources(empty_table).count() == 0
