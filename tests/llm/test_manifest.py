"""Digest trees against a plain recomputation."""

import hashlib

from pyspark.sql import functions as F

from cargolens.llm.manifest import digest, fold, prove, siblings_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, arity):
    """Root of ``nodes`` and the siblings on each one's way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            low = i - i % arity
            way.append(("".join(nodes[low:i]), "".join(nodes[i + 1:low + arity])))
        nodes = [sha("".join(nodes[k:k + arity])) for k in range(0, len(nodes), arity)]
        at = [i // arity for i in at]
    return nodes[0], ways


def test_trees_of_all_sizes(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "z": 2500, "é": 10}  # z spans several blocks
    rows = [(g, i, f"text {g} {i}", i) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, text string, _size long").repartition(5)
    for arity in (3, 2):
        found = prove(table.withColumn("leaf", digest(F.col("doc_id"), F.col("text"))), "source", "doc_id", arity=arity)
        found = found.withColumns({"folded": fold(F.col("leaf"), F.col("proof")), "siblings": siblings_digest(F.col("proof"))})
        got = {(r.source, r.doc_id): r for r in found.collect()}
        assert len(got) == len(rows)
        leaf = lambda g, i: sha(f"{len(str(i))}:{i}{len(f'text {g} {i}'.encode())}:text {g} {i}")
        trees = [tree([leaf(g, i) for i in range(n)], arity) for g, n in sizes.items()]
        root, above = tree([t[0] for t in trees], arity)
        for (g, n), (subroot, ways), up in zip(sizes.items(), trees, above):
            for i, way in enumerate(ways):
                r = got[g, i]
                assert (r.leaf, r.subroot, r.root, r.folded) == (leaf(g, i), subroot, root, root)
                assert r.siblings == sha("".join(a + b for a, b in way + up)) and r._size == i


def test_odd_rows(spark, empty_table):
    assert prove(empty_table.withColumn("leaf", F.lit("x")), "source", "doc_id").count() == 0
    rows = [(None, None, "old"), (None, None, "old"), (3, "x", None), (3, "x", "y"), (3, "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, root string").withColumn("source", F.lit("s"))
    found = prove(table.withColumn("leaf", digest(F.col("doc_id"), F.col("text"))), "source", "doc_id")
    got = found.select("root", fold(F.col("leaf"), F.col("proof")).alias("folded"), fold(F.lit("0"), F.col("proof")).alias("other")).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert all(r.root == r.folded != r.other for r in got)


def test_fields_cannot_run_together(spark):
    row = spark.range(1).select(digest(F.lit("ab"), F.lit("c")).alias("a"), digest(F.lit("a"), F.lit("bc")).alias("b"),
                                digest(F.lit(None), F.lit("")).alias("c")).first()
    assert row.a != row.b and row.c == sha("-0:")
