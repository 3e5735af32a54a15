"""Pipeline that turns raw documents into a training data mix.

Each stage takes a session, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. It preserves all input columns, including extra
ones, and returns no rows for empty input. Null text is treated as empty and remains null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoursift.llm import jobs
from hoursift.llm.decontamination import drop_contaminated
from hoursift.llm.mixing import apply_mix
from hoursift.llm.near_duplicates import NearDuplicates
from hoursift.llm.pseudonyms import pseudonymise
from hoursift.llm.tables import read_table, read_texts
from hoursift.sources.scratch import create_scratch_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled set. Empty texts are kept."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Empty texts form one cluster."""
    return NearDuplicates().drop(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and the length of each text."""
    return pseudonymise(docs, jobs.get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Null counts as a source."""
    return apply_mix(docs, jobs.mix_plan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared scratch storage."""
    docs = read_texts(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
