"""The text and vector jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import contamination, dialogue, language, licenses, mixture, near_text, passages, suffixes, tokens, toxicity, vectors
from cargolens.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages and lines that an earlier document has, and the spans removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, short_lines=True)


def perspective_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as chat text from each speaker's perspective."""
    return dialogue.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counted = tokens.count_tokens(read_table(spark, data_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_text.near_duplicates(docs, shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with one label whose cosine is at least 0.98."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a fourth of them, by checksum of the id, is never trained on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and to which shards they go."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    drawn = mixture.assign_draws(docs)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("grade"))
    labelled = docs.join(F.broadcast(toxicity.draw_labels(labels)), "doc_id")
    return toxicity.grade_severity(docs, toxicity.train(labelled)).drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document with their coverage and place."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text is covered by strings of 100 bytes that start earlier in the corpus."""
    found = suffixes.remove_earlier_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
