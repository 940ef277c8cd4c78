"""The corpus jobs, each a function of the session and the folder of tables."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import text as tx
from marquee.llm.bpe import decode_ids, encode_texts
from marquee.llm.clustering import cluster_vectors
from marquee.llm.decontaminate import find_items
from marquee.llm.language_id import identify_language, language_prototypes
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.minhash import group_near_duplicates
from marquee.llm.pitman_yor import score_texts
from marquee.llm.repetition import judge_repetition
from marquee.llm.resampling import resample
from marquee.llm.scratch import new_folder
from marquee.llm.sharding import assign_shards
from marquee.llm.token_shards import write_token_shards
from marquee.llm.toxicity import fit_chain, score_toxicity
from marquee.llm.warc import read_archives, write_archives

END_OF_DOCUMENT = 2
TOXIC_FROM = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    prototypes = language_prototypes(docs.where(tx.remainder(5) != 0))
    return identify_language(docs, prototypes).withColumn("held_out", tx.remainder(5) == 0)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and which items they are."""
    found = find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

    @F.pandas_udf("long")
    def covered(matches: pd.Series) -> pd.Series:
        out = []
        for spans in matches:
            total = end = 0
            for start, n in sorted((m["doc_word"], m["n_words"]) for m in spans):
                total += max(0, start + n - max(start, end))
                end = max(end, start + n)
            out.append(total)
        return pd.Series(out, dtype="int64")

    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select("doc_id", "n_words", covered("matches").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that a tenth of the documents is held out from."""
    return score_texts(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read each by its key."""
    docs = _table(spark, data_dir, "documents")
    shards = write_token_shards(docs, new_folder(spark, "tokens"), END_OF_DOCUMENT)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32).astype("int64")

    return shards.read(docs).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    return judge_repetition(_table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold, with the spans removed."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and report each record."""
    pages = _table(spark, data_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return (read_archives(write_archives(pages, new_folder(spark, "archives"))).where("last")
            .select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast(kind).alias("refers_to")))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """Labels as the chain predicts them: low quality first, then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    chain = fit_chain(docs, toxicity_labels(_table(spark, data_dir, "labels")), ["low_quality", "toxic"])
    scored = score_toxicity(docs, chain)
    return scored.withColumn("is_toxic", F.col("p_toxic") >= TOXIC_FROM if chain.models else F.lit(False))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the 40 shards hold nearly equal bytes."""
    placed = assign_shards(_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids for every embedding, with a digest of the centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, width=64)
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(components.cast("binary"), 256)).drop("centroid")
