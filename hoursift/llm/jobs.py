"""Jobs that run each operator with its production settings on a directory of input tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.llm import (
    decontamination,
    mixing,
    pseudonyms,
    secret_scan,
    token_counts,
    toxicity,
    warc,
)
from hoursift.llm.archive import PAGE_RECORD_ID, Archive
from hoursift.llm.language_model import LanguageModel
from hoursift.llm.near_duplicates import NearDuplicates
from hoursift.llm.tables import read_table, read_texts
from hoursift.sources.scratch import create_scratch_dir, stage_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

# Documents are split into this many folds, one of which is held out from training.
TOXICITY_FOLDS, LANGUAGE_FOLDS = 5, 10

# Placeholder, since pages have no capture timestamp.
CAPTURE_DATE = "1970-01-01T00:00:00Z"

# Spark session config keys. If the cache directory is unset, the token cache lasts for one run.
# If the secret is unset, pseudonyms use a publicly known key, so anyone can reverse them.
TOKEN_CACHE_DIR_CONF = "spark.hoursift.tokenCacheDir"
PSEUDONYM_SECRET_CONF = "spark.hoursift.pseudonymSecret"
_SAMPLE_PSEUDONYM_KEY = "for sample data only"


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the context window."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    cache_dir = (
        spark.conf.get(TOKEN_CACHE_DIR_CONF, None)
        or create_scratch_dir(spark, "token-cache").path
    )
    counts = token_counts.count_tokens(
        read_texts(spark, data_dir), tokenizer_path, cache_dir
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's matched words and benchmark items, using ten-word windows."""
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        read_texts(spark, data_dir), items
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with at most two copies of each document."""
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    targets = mixing.compute_source_targets(sizes, weights, MIX_SHARE, MAX_COPIES)
    return mixing.plan_mix(sizes, targets, MAX_COPIES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = mix_plan(read_texts(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, defaulting to the sample key."""
    return spark.conf.get(PSEUDONYM_SECRET_CONF, _SAMPLE_PSEUDONYM_KEY)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document, and report the number and kinds of values replaced."""
    result = pseudonyms.pseudonymise_text(F.col("text"), get_pseudonym_key(spark))
    pseudonymised = read_texts(spark, data_dir).select(
        "doc_id", F.inline(F.array(result))
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.concat_ws(",", F.sort_array(F.array_distinct("kinds"))).alias("kinds"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export them as WARC files, and return metadata for the exported records.

    Sizes and digests are computed from the payloads read back. Revisit records take theirs from
    the response record that matches their declared digest.
    """
    scratch_dir = create_scratch_dir(spark, "archive").path
    archive = Archive(spark, f"{scratch_dir}/store")
    archive.add_pages(read_texts(spark, data_dir, "pages"), CAPTURE_DATE)
    warc.write_warc(archive.records(), f"{scratch_dir}/warc")

    def extract_page_id(field: str) -> Column:
        return F.regexp_extract(
            warc.header(field), PAGE_RECORD_ID % "(.*)", 1
        ).try_cast("long")

    metadata = warc.read_warc(spark, f"{scratch_dir}/warc").select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        warc.header("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.substring_index(warc.header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        warc.payload_digest(F.col("payload")).alias("own_digest"),
        F.length("payload").cast("long").alias("own_bytes"),
    )
    records = stage_table(metadata, "warc-records").rows
    responses = records.where("record_type = 'response'").select(
        "own_digest", "own_bytes"
    )
    payloads = stage_table(
        responses.distinct().toDF("payload_digest", "payload_bytes"), "payloads"
    ).rows
    joined = records.join(payloads, "payload_digest", "left")
    return joined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a digest of rule matches, plus all spans."""
    docs = read_texts(spark, data_dir)
    formats = secret_scan.learn_formats(secret_scan.label_with_rules(docs))

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    rule_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.LEARNED)
    return secret_scan.scan_secrets(docs, formats).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in secret_scan.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest ID in its near-duplicate cluster."""
    return (
        NearDuplicates()
        .classes(read_texts(spark, data_dir))
        .select("doc_id", "class_id")
    )


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(TOXICITY_FOLDS))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scores = toxicity_model(spark, data_dir).score(read_texts(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", predicted
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the corpus and return each document's unigram and trigram log10 probability."""
    docs = read_texts(spark, data_dir)
    held_out = _is_held_out(LANGUAGE_FOLDS)
    model = LanguageModel.train(
        docs.where(~held_out), create_scratch_dir(spark, "trigrams").path
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )
