"""Learning to rank: fit per-field match weights from relevance judgments.

Features measure how well a field matches a search, without encoding the terms themselves, so the
model generalizes to unseen searches.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.functions import bm25
from hoursift.functions.logic import total
from hoursift.operators.collection import Collection
from hoursift.operators.relevance import (
    HIGHEST_GRADE,
    LOWEST_GRADE,
    matched_postings,
    search_terms,
    term_score,
    weighted_postings,
)
from hoursift.sources.files import Folder
from hoursift.sources.scratch import stage_table

_MODEL_FILE = "model.json"


def _feature_aggregates(fields: Sequence[str]) -> dict[str, Column]:
    """Map feature names to aggregates over the matched postings of a search-document pair."""
    saturation = bm25.saturation(F.col("tf"), F.col("relative_length"))

    def sum_for_field(field: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("field") == field, value)), F.lit(0.0))

    features = {}
    for field in fields:
        features[f"{field}_bm25"] = F.log1p(sum_for_field(field, term_score()))
        features[f"{field}_must"] = F.log1p(
            sum_for_field(field, F.when(F.col("required"), saturation))
        )
        features[f"{field}_should"] = F.log1p(
            sum_for_field(field, F.when(~F.col("required"), saturation))
        )
    return features


def with_features(
    pairs: DataFrame,
    collection: Collection,
    fields: Sequence[str],
    key_col: str,
    searches: DataFrame,
) -> DataFrame:
    """Return distinct pairs of ``search_id`` and document ``key_col``, with one column per feature."""
    terms = search_terms(searches)
    matched = matched_postings(
        pairs, terms, weighted_postings(collection, fields, key_col, terms), key_col
    )
    features = [
        feature.alias(name) for name, feature in _feature_aggregates(fields).items()
    ]
    return stage_table(matched.groupBy(*pairs.columns).agg(*features), "features").rows


@dataclass(frozen=True)
class RankingModel:
    """A linear model that predicts a search-document pair's relevance grade from its features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, fields: Sequence[str], reg_param: float = 0.02
    ) -> RankingModel:
        """Fit ridge regression to the ``mean_grade`` of rows from ``with_features``."""
        feature_cols = list(_feature_aggregates(fields))
        min_grade, max_grade = examples.agg(
            F.min("mean_grade"), F.max("mean_grade")
        ).first()
        if min_grade == max_grade:
            return cls(min_grade or 0.0, {})
        training_df = examples.select(
            "mean_grade", array_to_vector(F.array(*feature_cols)).alias("features")
        )
        model = LinearRegression(labelCol="mean_grade", regParam=reg_param).fit(
            training_df
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def prediction(self) -> Column:
        """Return an expression for the predicted grade of a row from ``with_features``."""
        raw_score = self.intercept + total(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return F.least(F.greatest(raw_score, F.lit(LOWEST_GRADE)), F.lit(HIGHEST_GRADE))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a directory that does not already contain a model."""
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RankingModel:
        """Read a saved model."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))
