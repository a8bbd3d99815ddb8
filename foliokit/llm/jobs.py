"""Jobs that apply the text operators to whole tables of one data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.llm import (compression_classifier, fill_in_middle, log_bilinear, nearest_vectors, ngram_join, page_wrappers,
                          pair_merges, quality_rules, sentence_pieces, source_mixing)
from foliokit.llm.storage import saved
from foliokit.sources.tables import read_table


def _fold(n: int) -> Column:
    """Which of n folds a document belongs to, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the adaptive quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = saved(docs.select("doc_id", "lang", "source", quality_rules.measures(F.col("text")).alias("m")),
                     "quality-measures")
    return quality_rules.judge(measured, "m").select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        quality_rules.base_failed(F.col("m")).alias("base_failed"), "kept")


def fit_quality(spark: SparkSession, data_dir: str) -> compression_classifier.Model:
    """The quality model of all labelled documents outside the held-out fold."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return compression_classifier.fit(docs, labels.where(_fold(4) != 2).select("doc_id", F.col("quality").alias("good")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned outside one fold."""
    model = fit_quality(spark, data_dir)
    return read_table(spark, data_dir, "documents").select(
        "doc_id", (_fold(4) == 2).alias("held_out"),
        compression_classifier.score(F.col("text"), model).alias("score")).withColumn(
            "predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and how many others it is linked to."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    return source_mixing.mix(read_table(spark, data_dir, "documents"), copy="copy_no")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    found = sentence_pieces.encode(F.col("text"), piece_model(), check=True)
    return read_table(spark, data_dir, "documents").select("doc_id", found.alias("x")).select(
        "doc_id", "x.pieces", F.size("x.pieces").alias("n_pieces"), "x.restored")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one fold."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(5) == 1)
    training = docs.where(~F.col("held_out"))
    table, counts = log_bilinear.count_tokens(training)
    values = log_bilinear.train(training, counts)
    return log_bilinear.score(docs, table, counts, values, F.col("doc_id"), F.col("held_out"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_wrappers.main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for filling gaps, and checksums of the result and of the text restored from it."""
    moved = fill_in_middle.rearrange(F.col("text"), F.col("doc_id"))
    return read_table(spark, data_dir, "documents").select("doc_id", moved.alias("x")).select(
        "doc_id", "x.n", "x.form", "x.prefix_chars", "x.middle_chars", F.sha2("x.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("x.output"), F.col("x.form")), 256).alias("restored_sha256"))


def merged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and checksums of its packed ids and of the text decoded from them."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    found = pair_merges.encode(F.coalesce("text", F.lit("")), tokenizer, decoded=True)
    return read_table(spark, data_dir, "documents").select("doc_id", found.alias("x")).select(
        "doc_id", (F.octet_length("x.ids") / 4).cast("long").alias("n_tokens"), F.sha2("x.ids", 256).alias("ids_sha256"),
        F.sha2("x.decoded", 256).alias("decoded_sha256"))
