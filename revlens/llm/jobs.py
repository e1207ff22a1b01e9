"""One function per query over the text tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    classifier,
    clustering,
    decontaminate,
    html_wrappers,
    packing,
    planned_packing,
    quality_rules,
    sharding,
    simhash,
    substring_repeats,
    token_counts,
    whitening,
    window_repeats,
)
from .common import checkpointed, table, tokenizer_path

#: The byte-level BPE that counts and packs tokens.
VOCABULARY = "byte_bpe_50k.json"


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 24 shards."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack(table(spark, data_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with a checksum of their ids, packed into sequences."""
    pieces = packing.cut_documents(docs, tokenizer_path(VOCABULARY))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(checkpointed(summed))


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict of the combined rules."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, errors=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between the two."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_word_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item but for at most a tenth of its words."""
    return decontaminate.find_word_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def _held_out() -> Column:
    """The third of the documents that no label is learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels that aren't held out."""
    scored = classifier.score_quality(table(spark, data_dir, "documents"), training_labels(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without 100-byte strings that occurred earlier."""
    cleaned = substring_repeats.remove_repeated_strings(table(spark, data_dir, "documents").select("doc_id", "text"), length=100)
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 35 words that stand elsewhere too."""
    cleaned = window_repeats.remove_repeated_windows(table(spark, data_dir, "documents"), width=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences of 1,024 tokens as best fit needs."""
    pieces = planned_packing.cut_at_end(table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY))
    return planned_packing.pack_by_plan(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each."""
    whitened = whitening.whiten(table(spark, data_dir, "embeddings"), components=32)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return whitened.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, its distance from the centroid, and how tight cluster and clustering are."""
    found = clustering.cluster_vectors(table(spark, data_dir, "embeddings"), clusters=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
