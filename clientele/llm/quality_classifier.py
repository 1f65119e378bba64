"""Document quality by a factorisation machine.

Features are hashed words, the text's structure (shares of symbols, capitals,
marks, repeated words) and its length.  Pairs of features interact through
low-rank factors, which the model sums in linear time when it scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.text_stats import FIELDS, text_stats

#: Labelled documents that train the model at most, chosen by a hash of their ids.
TRAINING_ROWS = 6000
WORD_BUCKETS = 1 << 11
FACTORS = 4


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _structure(texts: pd.Series) -> pd.Series:
    """Structure and length of each text, each from 0 to about 1."""
    counts = np.array([text_stats(t) for t in texts], float).reshape(-1, len(FIELDS))
    n = dict(zip(FIELDS, counts.T))
    words, chars = n["n_words"] + 5, n["word_chars"] + 25
    shares = [
        np.log1p(20 * n[count] / of) / 3
        for count, of in (
            ("n_symbols", words), ("n_same_words", words), ("n_repeat_words", words), ("n_dup_lines", words),
            ("n_upper", chars), ("n_marks", chars), ("n_digits", chars),
        )
    ]
    return pd.Series(list(np.stack([*shares, np.log(chars / words) / 3, np.log1p(n["n_words"]) / 10], axis=1)))


def _features(docs: DataFrame, text: Column) -> DataFrame:
    text = F.coalesce(text, F.lit(""))
    rows = docs.withColumn("_structure", array_to_vector(_structure(text))).withColumn("_words", F.split(text, r"[ \t-\r]+"))
    stages = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True),
        Normalizer(inputCol="_counts", outputCol="_hashed"),
        VectorAssembler(inputCols=["_structure", "_hashed"], outputCol="_features"),
    ]
    return PipelineModel(stages).transform(rows).drop("_structure", "_words", "_counts", "_hashed")


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 42, training_rows: int = TRAINING_ROWS):
    """The model, from at most ``training_rows`` labelled rows (``doc_id, quality``); null labels and ids teach nothing."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(training_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = _features(texts, F.col("text")).select("_features", F.col("label").cast("double").alias("label"))
    machine = FMClassifier(
        featuresCol="_features", labelCol="label", factorSize=FACTORS, maxIter=150, stepSize=0.05, regParam=1e-4, seed=seed,
    )
    return machine.fit(rows.repartition(4))


def score_quality(docs: DataFrame, model) -> DataFrame:
    """``row, score``: each input row as a struct, and how likely its text is good, from 0 to 1.

    Null and empty texts get a score like any other, that of a text without words.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    scored = model.transform(_features(rows, F.col("text")).drop("text"))
    return scored.select("row", vector_to_array("probability")[1].alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents that a model trained on ``labels`` scores at ``least_score`` or more.

    Null and empty texts stay or go by their score, too.
    """
    scored = score_quality(docs, fit_quality(docs, labels)).where(F.col("score") >= least_score)
    return scored.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
