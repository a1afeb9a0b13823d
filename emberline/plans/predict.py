"""Predict Pile or Broadcast for records whose class is Unknown.

A logistic regression over hashed burn-name words, the reporting state and
the reported type, trained with Spark ML on records whose class is known.
Feature hashing keeps the model's size fixed however many distinct words
the names hold, and training runs as distributed gradient passes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN = ("Pile", "Broadcast")
FEATURE_COLUMNS = ["state", "burn_name", "burntype_reported"]


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.lower(F.coalesce(F.col("burn_name"), F.lit(""))).alias("__name"),
        F.coalesce(F.col("state"), F.lit("")).alias("__state"),
        F.coalesce(F.col("burntype_reported"), F.lit("")).alias("__reported"))


def burn_type_model(num_features: int = 1 << 16, max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    words = RegexTokenizer(inputCol="__name", outputCol="__words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1)
    name_tf = HashingTF(inputCol="__words", outputCol="__name_vec", numFeatures=num_features)
    cats = FeatureHasher(inputCols=["__state", "__reported"], outputCol="__cat_vec", numFeatures=1 << 10,
                         categoricalCols=["__state", "__reported"])
    both = VectorAssembler(inputCols=["__name_vec", "__cat_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[words, name_tf, cats, both, lr])


def training_rows(classified: DataFrame) -> DataFrame:
    rows = classified.filter(F.col("burntype_classified").isin(*KNOWN))
    return _features(rows).withColumn("label", (F.col("burntype_classified") == "Pile").cast("double"))


def fit_burn_type_model(classified: DataFrame, **params) -> PipelineModel:
    return burn_type_model(**params).fit(training_rows(classified))


def predict_unknown_burn_type(classified: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Records classed Unknown with a predicted class and its probability."""
    model = model or fit_burn_type_model(classified)
    unknown = _features(classified.filter(F.col("burntype_classified") == "Unknown"))
    scored = model.transform(unknown)
    p_pile = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        "state", "source_id", "burn_date", "burn_name", "burntype_reported",
        F.when(F.col("prediction") == 1.0, F.lit("Pile")).otherwise(F.lit("Broadcast")).alias("predicted_class"),
        p_pile.alias("probability_pile"))

