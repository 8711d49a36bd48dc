"""Cleaning of a document corpus for training, stage by stage.

Each stage takes the documents that its predecessor kept, as a DataFrame with the columns of
``documents``, and returns those to go on with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import contamination, language, mixture, near_text, passages
from cargolens.llm.tables import materialise
from cargolens.sources.tables import read_table


READ = ["doc_id", "text", "source"]


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that the stages read, and all others in one, so that no working column can clash with them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _together(found: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` out of what a stage made of them."""
    return [found[c] if c in READ else found["_rest"][c].alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects."""
    found = language.identify(_apart(docs), language.train(docs)).where("not rejected")
    return found.select(*_together(found, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = near_text.near_duplicates(_apart(docs)).where("kept").dropDuplicates(["doc_id", "component_id", "text"])
    return found.select(*_together(found, docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages and lines that an earlier document has; documents with nothing else go."""
    found = passages.remove_repeated_passages(_apart(docs), short_lines=True).where("size(removed_spans) = 0 or trim(text) <> ''")
    return found.select(*_together(found, docs)).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    found = contamination.find_contamination(_apart(docs), read_table(spark, sf_dir, "benchmark")).where("not contaminated")
    return found.select(*_together(found, docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for, each with its ``mix_shard``."""
    found = mixture.mix_sources(_apart(docs))
    return found.select(*_together(found, docs), found["shard"].alias("mix_shard"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
