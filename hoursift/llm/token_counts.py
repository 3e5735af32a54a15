"""Token counting, cached by content hash so that no text is encoded twice within or across runs."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoursift.llm.arrays import (
    byte_lengths,
    from_utf8,
    lengths_to_offsets,
    split_by_weight,
    split_batches,
    to_utf8,
)
from hoursift.llm.documents import KEY, key_columns, only, stage_keys, text_or_empty
from hoursift.sources.files import Folder
from hoursift.sources.scratch import stage_table

_CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
# An encoding takes about 100 times the memory of its text, so encode in small chunks.
_BYTES_PER_CALL = 16 << 10
_MAX_CACHE_BYTES = 8 << 20


class _SentencePieceCounter:
    library = "sentencepiece"

    def __init__(self, model_bytes: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_bytes)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text.as_py())) for text in texts], np.int64
        )


class _TokenizersCounter:
    library = "tokenizers"

    def __init__(self, model_bytes: bytes) -> None:
        # Spark already runs one task per core, so tokenizer threads are unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(model_bytes))
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._count_by_word(texts) if self._by_word else self._encode(texts)

    def _forget(self) -> None:
        self._pieces, self._counts = pa.array([], pa.large_string()), np.zeros(
            0, np.int64
        )

    def _encode(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in split_by_weight(byte_lengths(texts), _BYTES_PER_CALL):
            strings = texts[chunk].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            counts[chunk] = list(map(len, encoded))
        return counts

    def _count_by_word(self, texts: pa.Array) -> np.ndarray:
        """Split before each space next to a visible ASCII character; encode distinct pieces once."""
        data, offsets = to_utf8(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if self._pieces.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, from_utf8(data, boundaries)]
        ).dictionary_encode()
        self._pieces = dict_array.dictionary
        self._counts = np.append(self._counts, self._encode(self._pieces[n_cached:]))
        token_offsets = lengths_to_offsets(
            self._counts[dict_array.indices[n_cached:].to_numpy()]
        )
        return np.diff(token_offsets[np.searchsorted(boundaries, offsets)])


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never cross the ``_count_by_word`` boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    may_cross_boundary = (
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config.get("added_tokens", ())
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(may_cross_boundary)
    )


_COUNTERS = {".json": _TokenizersCounter, ".model": _SentencePieceCounter}


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag marking cache hits.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a SentencePiece ``.model`` file. No BOS or
    EOS token is added, and no truncation or padding is applied.

    The cache is a Parquet table keyed by a hash of the text and a hash of the tokenizer file and
    library version. Null is normalised to the empty string, which has no tokens; any further
    normalisation could change a count. Cache misses are deduplicated: each distinct text is read
    from one document, encoded and appended to the cache, so duplicates add no encoding cost.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    if path.suffix not in _COUNTERS:
        raise ValueError(f"{path.name} ends in none of {', '.join(_COUNTERS)}")
    counter_cls = _COUNTERS[path.suffix]
    model_bytes = path.read_bytes()
    tokenizer_hash = hashlib.sha256(
        version(counter_cls.library).encode() + model_bytes
    ).hexdigest()

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    hashes_df = stage_table(
        docs.select(*key_columns(), _content_hash(), n_bytes), "text-digests"
    ).rows
    cache_keys_df = hashes_df.groupBy(
        "content", F.lit(tokenizer_hash).alias("tokenizer")
    ).agg(F.min(F.struct(*KEY)).alias("holder"))
    cache_df = spark.createDataFrame([], _CACHE_SCHEMA)
    if Folder(spark, cache_dir).exists():
        cache_df = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    # Deduplicate, since concurrent runs may have appended the same text.
    deduped_df = cache_df.where(F.col("tokenizer") == tokenizer_hash).dropDuplicates(
        ["content"]
    )
    lookup_df = stage_table(
        cache_keys_df.join(deduped_df, ["content", "tokenizer"], "left"),
        "cached-counts",
    ).rows

    misses_df = only(
        docs, stage_keys(lookup_df.where("n_tokens IS NULL").select("holder.*"))
    )
    computed_df = stage_table(
        _compute_token_counts(misses_df, counter_cls, model_bytes).distinct(),
        "fresh-counts",
    ).rows
    new_entries_df = computed_df.withColumn("tokenizer", F.lit(tokenizer_hash))
    new_entries_df.write.partitionBy("tokenizer").mode("append").parquet(cache_dir)

    hits_df = lookup_df.where("n_tokens IS NOT NULL").select("content", "n_tokens")
    counts_df = hits_df.withColumn("cached", F.lit(True)).union(
        computed_df.withColumn("cached", F.lit(False))
    )
    return hashes_df.join(counts_df, "content").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("content")


def _compute_token_counts(
    docs: DataFrame, counter_cls: type, model_bytes: bytes
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in split_batches(batches):
            counter = counter or counter_cls(broadcast_model.value)
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counter.count(batch["text"]))
            )

    texts_df = docs.select(_content_hash(), text_or_empty().alias("text"))
    return texts_df.mapInArrow(count_partition_tokens, "content binary, n_tokens long")
