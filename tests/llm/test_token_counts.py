"""Test token counts against the tokenizer libraries, and cache reuse across runs."""

import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoursift.llm import jobs
from hoursift.llm.token_counts import count_tokens
from tests.building import generate_random_texts
from tests.comparing import bag, collect_sorted_column
from tests.llm.building import EDGE_CASE_ROWS, documents, read_sample_rows

TEXT_FRAGMENTS = [
    "",
    "",
    "a",
    "é",
    "It's",
    "\n",
    " ",
    " ",
    "12",
    "?!",
    "<|endoftext|>",
    "🌊",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [*generate_random_texts(1, TEXT_FRAGMENTS, 400, 12), "long word " * 30_000]
    ),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    token_counter = make_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text), False)
        for doc_id, text in ROWS
    ]
    assert bag(
        count_tokens(documents(spark, ROWS), get_tokenizer_path(name), str(tmp_path))
    ) == bag(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache_dir = tmp_path / "cache"

    def run_and_get_cache_hits(rows, name="byte_bpe_50k.json"):
        counts_df = count_tokens(
            documents(spark, rows), get_tokenizer_path(name), str(cache_dir)
        )
        assert counts_df.count() == len(rows)
        return collect_sorted_column(counts_df.where("cached"), "doc_id")

    assert (
        run_and_get_cache_hits([])
        == run_and_get_cache_hits([(1, "old"), (2, "old"), (3, None)])
        == []
    )
    assert run_and_get_cache_hits([(4, "old"), (5, ""), (6, "new")]) == [4, 5]
    assert run_and_get_cache_hits([(7, "old")], "word_bpe_49k.json") == []
    assert pq.read_table(cache_dir).num_rows == 4


def test_job_flags_long_documents(spark, small_tables):
    token_counter = make_token_counter(jobs.TOKENIZER_FILE)
    rows = read_sample_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), token_counter(text), token_counter(text) > 1024)
        for doc_id, text in rows
    ]
    assert bag(jobs.document_tokens(spark, small_tables)) == bag(expected)
