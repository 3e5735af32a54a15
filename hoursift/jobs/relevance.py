"""Jobs that evaluate and tune article ranking for the saved searches."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hoursift.jobs.tables import ARTICLES, JUDGMENTS, SAVED_SEARCHES
from hoursift.operators import relevance
from hoursift.operators.learned_ranking import RankingModel, with_features
from hoursift.sources.scratch import create_scratch_dir


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the BM25 ranking of each search's judged articles."""
    articles = ARTICLES.collection(spark, data_dir)
    searches = SAVED_SEARCHES.read(spark, data_dir)
    judgments = JUDGMENTS.read(spark, data_dir)
    metrics = relevance.evaluate_ranking(
        articles, "body", "article_id", searches, judgments
    )
    return metrics.select("search_id", "judged", "ndcg")


def tune_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search BM25 ``k1`` and ``b`` on training searches and evaluate on held-out searches."""
    articles = ARTICLES.collection(spark, data_dir)
    searches = SAVED_SEARCHES.read(spark, data_dir)
    judgments = JUDGMENTS.read(spark, data_dir)
    param_grid = list(product((0.6, 1.2, 2.0), (0.25, 0.5, 0.75, 1.0)))
    return relevance.tune_bm25(
        articles, "body", "article_id", searches, judgments, param_grid
    )


def feedback_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved search with three rounds of pseudo-relevance feedback.

    Each round adds the highest-weighted new term from the search's top 10 articles.
    """
    articles = ARTICLES.collection(spark, data_dir)
    searches = SAVED_SEARCHES.read(spark, data_dir)
    added_terms = relevance.expand_searches(articles, "body", "article_id", searches)
    return added_terms.withColumnRenamed("step", "round_number")


def learn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save field weights for title, body and captions, then predict held-out grades."""
    articles = ARTICLES.collection(spark, data_dir)
    searches = SAVED_SEARCHES.read(spark, data_dir)
    fields = ("title", "body", "captions")
    judgments = JUDGMENTS.read(spark, data_dir)
    pairs = relevance.judged_pairs(articles, "article_id", searches, judgments)
    examples = with_features(pairs, articles, fields, "article_id", searches)

    path = create_scratch_dir(spark, "ranking-model").path
    RankingModel.fit(examples.where("NOT held_out"), fields).save(spark, path)
    predicted = RankingModel.load(spark, path).prediction().alias("predicted")
    return examples.where("held_out").select(
        "search_id", "article_id", "mean_grade", predicted
    )
