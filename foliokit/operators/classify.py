"""Classifying statement lines by security type from their name and symbol.

A multinomial naive Bayes model is trained on the security master: every
labelled security contributes the words of its name plus a few symbol-shape
tokens (length, trailing X, digits).  Statement lines whose symbol is not in
the master are then scored with the same features.  Training is one pass of
distributed counting (Spark ML), so it scales with the master's size, and
scoring is a map over the lines with the small model broadcast to tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.functions.text import trim_ws

TYPES = ("STOCK", "ETF", "MUTUAL_FUND", "MONEY_MARKET", "BOND")
NUM_FEATURES = 1 << 14
# Added to the count of every hashed feature.  With so many features a larger
# value would outweigh the counts of types that have few securities.
SMOOTHING = 0.01


def feature_tokens(name: Column, symbol: Column) -> Column:
    """Upper-cased name words plus symbol-shape tokens, as an array of strings."""
    words = F.filter(F.split(F.upper(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}%./]+"),
                     lambda w: w != "")
    sym = F.coalesce(trim_ws(symbol), F.lit(""))
    shape = F.array(
        F.concat(F.lit("~len"), F.length(sym).cast("string")),
        F.when(sym.endswith("X"), F.lit("~endx")).otherwise(F.lit("~noendx")),
        F.when(sym.rlike(r"\d"), F.lit("~digit")).otherwise(F.lit("~nodigit")))
    return F.concat(words, shape)


def train(labelled: DataFrame, smoothing: float = SMOOTHING) -> PipelineModel:
    """Fit on rows with ``tokens`` and ``security_type``; the model scores ``tokens``.

    The returned model maps tokens to features, predicts, and turns the
    predicted index back into the type label (``predicted_type``).
    """
    indexer = StringIndexer(inputCol="security_type", outputCol="label").fit(labelled)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                    modelType="multinomial").fit(tf.transform(indexer.transform(labelled)))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type",
                         labels=indexer.labels)
    return PipelineModel(stages=[tf, nb, back])


def classify(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add predicted_type and confidence (its posterior probability) to rows with ``tokens``."""
    scored = model.transform(rows)
    return (scored.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
            .drop("features", "rawPrediction", "probability", "prediction"))
