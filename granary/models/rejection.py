"""Predict the probability that the reconciler rejects a document, based on its past decisions.

The model is a sparse logistic regression over features of a document's fields: whether they are null, empty, zero or
false, and the tokens in their text. No fields are hand-picked, so it adapts when the reconciler's rules change.
"""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.layout import AUDITED_FOLDERS
from granary.paths import SharedPath
from granary.scratch import measure

_N_FEATURES = 2**14
# Each iteration scans the training data, and more iterations do not improve held-out accuracy.
_MAX_ITERATIONS = 15
# Regularization strength in equivalent training rows, so a feature needs a few examples to have an effect.
_REGULARIZATION_ROWS = 1.5


@dataclass(frozen=True)
class RejectionModel:
    """Rejection classifier. Falls back to a constant `base_rate` unless the training data contains both classes."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, labelled: DataFrame, path: str) -> "RejectionModel":
        """Fit a model predicting `is_rejected` from `folder` and `json`, save it to a new path and reload it."""
        label = F.col("is_rejected").cast("double").alias("label")
        training = measure(
            _with_feature_terms(labelled).select("traits", label),
            n_rejected=F.count_if(F.col("label") == 1),
        )
        n_rejected = training.metrics["n_rejected"]
        has_regression = 0 < n_rejected < training.count
        if has_regression:
            estimator = LogisticRegression(
                regParam=_REGULARIZATION_ROWS / training.count,
                elasticNetParam=0.5,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
            )
            estimator.fit(_with_features(training.rows)).save(f"{path}/regression")
        # The summary is written last, so it serves as the commit marker for the model.
        summary = {
            "base_rate": (n_rejected + 1) / (training.count + 2),
            "has_regression": has_regression,
        }
        SharedPath(labelled.sparkSession, f"{path}/summary.json").create_text(
            json.dumps(summary)
        )
        return cls.load(labelled.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RejectionModel":
        summary = json.loads(SharedPath(spark, f"{path}/summary.json").read_text())
        regression = (
            LogisticRegressionModel.load(f"{path}/regression")
            if summary["has_regression"]
            else None
        )
        return cls(summary["base_rate"], regression)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `risk` column with each document's rejection probability, from 0 to 1."""
        if self.regression is None:
            return documents.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(
            _with_features(_with_feature_terms(documents))
        )
        # Round for reproducibility: further digits depend on the order in which task gradients were summed.
        return scored.select(
            *documents.columns,
            F.round(vector_to_array("probability")[1], 6).alias("risk"),
        )


def train_and_score(
    documents: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Fit and save a model on documents reconciled before `train_before`, then score all audited documents.

    `split` is 'train' for those documents, 'test' for ones reconciled later, and 'pending' for unlabelled ones.
    """
    split = (
        F.when(F.isnull("reconciled_at") | F.isnull("is_rejected"), "pending")
        .when(F.col("reconciled_at") < F.lit(train_before), "train")
        .otherwise("test")
    )
    audited = documents.filter(F.col("folder").isin(*AUDITED_FOLDERS)).withColumn(
        "split", split
    )
    model = RejectionModel.train(audited.filter(F.col("split") == "train"), model_path)
    return model.score(audited).select("folder", "id", "split", "risk")


def _with_feature_terms(documents: DataFrame) -> DataFrame:
    members = J.members(F.try_element_at(J.members("_document"), F.col("folder")))
    typed_members = F.transform_values(
        members,
        lambda _, value: F.struct(
            J.kind(value).alias("kind"), J.text(value).alias("text")
        ),
    )
    member_terms = F.flatten(
        F.map_values(F.transform_values(typed_members, _member_feature_terms))
    )
    terms = F.array_append(
        F.coalesce(member_terms, F.lit(["unusable"])),
        F.concat(F.lit("folder "), "folder"),
    )
    return (
        J.with_parsed_value(documents, "json", "_document")
        .withColumn("traits", terms)
        .drop("_document")
    )


def _member_feature_terms(name: Column, value: Column) -> Column:
    """Build feature terms for a JSON member's type, missingness and tokens.

    All parent id fields use the same prefix, so small folders benefit from shared weights.
    """
    kind, text = value["kind"], value["text"]
    prefix = F.when(name.endswith("_id"), "parent").otherwise(name)
    is_missing = (
        (kind == "null")
        | (F.trim(text) == "")
        | ((kind == "number") & (text.try_cast("double") <= 0))
    )
    type_term = F.concat_ws(
        " ", prefix, F.lit("is"), F.when(kind == "boolean", text).otherwise(kind)
    )
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\S)\p{L}{2,}+(?!\S)"), 0)
    token_terms = F.transform(
        tokens, lambda token: F.concat_ws(" ", prefix, F.lit("has"), token)
    )
    return (
        F.when(
            is_missing,
            F.array(
                type_term,
                F.concat(prefix, F.lit(" is lacking")),
                F.lit("something is lacking"),
            ),
        )
        .when(kind == "string", F.array_append(token_terms, type_term))
        .otherwise(F.array(type_term))
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_FEATURES, binary=True
    ).transform(df)
