"""From raw documents to encoded training text, stage by stage.

Every stage is a function of the session, the documents that the stage before it
kept, and the data folder.  Its result is written as Parquet and read again by
the next one, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliokit.llm import compression_classifier, jobs, ngram_join, quality_rules, sentence_pieces, source_mixing
from foliokit.llm.storage import saved
from foliokit.sources.tables import read_table

#: Probability of good quality from which a document is kept.
MIN_QUALITY = 0.7


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents far outside of what is usual for their language and source."""
    return quality_rules.keep_good(docs)


def pass_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    model = jobs.fit_quality(spark, sf_dir)
    return docs.where(compression_classifier.score(F.col("text"), model) >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return ngram_join.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return source_mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as `pieces`."""
    return docs.withColumn("pieces", sentence_pieces.encode(F.col("text"), jobs.piece_model()))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
