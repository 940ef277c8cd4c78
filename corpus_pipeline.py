"""Preparation of a document corpus for language-model training.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns their token ids.  Documents that hold a
benchmark passage leave late, so the stages before never prefer them to others:
text that a clean document shares with them stays in the clean one.

In every stage, null and empty texts and rows without ``doc_id`` pass unchanged,
rows that repeat a ``doc_id`` count as one document, and extra columns are kept.
Empty tables give empty results.  ``run`` writes every
stage as Parquet and reads it again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import decode_ids, encode_texts
from marquee.llm.decontaminate import find_items, remove_contaminated
from marquee.llm.line_dedup import clean_repeated_lines
from marquee.llm.minhash import keep_one_of_each_group
from marquee.llm.queries import toxicity_labels
from marquee.llm.scratch import Stored
from marquee.llm.toxicity import fit_chain, remove_category


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, doesn't call toxic."""
    labels = toxicity_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return remove_category(docs, fit_chain(docs, labels, ["low_quality", "toxic"]), "toxic")


def contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of the documents that a later stage drops for a benchmark passage."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return Stored(found.where(F.size("matches") > 0).select("doc_id"), "contaminated").df


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, a clean one if there is any."""
    return keep_one_of_each_group(docs, last=contaminated(spark, docs, sf_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; ``n_chars`` follows the text."""
    cleaned = clean_repeated_lines(docs, last=contaminated(spark, docs, sf_dir))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return decode_ids(encode_texts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated lines", cut_repeated_lines),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = Stored(stage(spark, docs, sf_dir), name.replace(" ", "-")).df
    return docs
