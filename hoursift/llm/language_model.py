"""Train and apply a trigram language model stored as a sharded Elias-Fano trie.

N-grams are not pruned, so the model grows with the corpus and no task loads it in full. Instead,
n-grams are shuffled to their shard, in one packed row (a packet) per text slice and shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    split_batches,
    split_words,
)
from hoursift.llm.documents import KEY, key_columns, text_or_empty
from hoursift.llm.packing import (
    delta_decode,
    load_parts,
    pack,
    delta_encode,
    unpack,
    write_parts,
)
from hoursift.llm.trigram_trie import (
    BOUNDARY,
    UNSEEN_PSEUDOCOUNT,
    Trie,
    Trigrams,
    Vocabulary,
    hash_words,
)
from hoursift.sources.files import Folder
from hoursift.sources.scratch import cleanup_shuffle_files, scratch_scope, stage_table

_VOCABULARY = "vocabulary"
_PACKET_SCHEMA = "shard long, slice long, packet binary"
# Sentinel slice ID for training packets that contain word counts instead of trigrams.
_WORD_COUNTS_SLICE_ID = -1

_SLICE_BYTES = 4 << 20
_ROWS_PER_LOOKUP = 50_000
_ROWS_PER_MERGE = 750_000
# Scores are quantized to integer multiples of this unit, so sums do not depend on shuffle order.
_SCORE_UNIT = 2.0**-12


class LanguageModel:
    """A trained model in a directory that all executors can access via a mount or ``pyarrow.fs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. A null or
    blank text therefore has one token.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        if not folder.exists(_VOCABULARY):
            raise FileNotFoundError(f"{path} holds no finished language model")
        self._uri = folder.make()
        self.train_tokens = _vocabulary(self._uri).tokens

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        shard_tokens: int = 600_000,
        frequent_words: int = 1 << 20,
    ) -> LanguageModel:
        """Count all unigrams, bigrams and trigrams and write the model to a new or empty directory.

        Building a shard uses about 250 bytes per token; set ``shard_tokens`` as high as executor
        memory allows. At most ``frequent_words`` words are collected and broadcast. The remaining
        word counts are joined to the shards that need them, which produces the same model.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, path)
        if folder.find("*"):
            raise FileExistsError(f"{path} is not empty")
        texts = docs.select(text_or_empty().alias("text"))
        uri = folder.make()
        with scratch_scope():
            vocabulary_parts, rare_words = _count_words(
                texts, shard_tokens, frequent_words
            )
            _build_shards(texts, vocabulary_parts, rare_words, uri)
        # Write the vocabulary last, since its presence marks the model as complete.
        write_parts(f"{uri}/{_VOCABULARY}", vocabulary_parts)
        # Clean up twice: the plan for the rare-word join survives one garbage collection.
        cleanup_shuffle_files(spark)
        cleanup_shuffle_files(spark)
        return cls(spark, path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the log10 probability of its full text as ``score``.

        The result also includes ``n_tokens``, ``n_known`` (the number of tokens seen in training)
        and the exact ``unigram_score``, computed from the same counts with add-0.1 smoothing.
        """
        uri = self._uri
        # Slice IDs are positional, so sort to ensure that a retried task produces the same slices.
        texts = docs.select(
            *key_columns(), text_or_empty().alias("text")
        ).sortWithinPartitions(*KEY)
        requests = texts.drop("text_hash").mapInArrow(
            lambda batches: _build_lookup_requests(batches, uri), _PACKET_SCHEMA
        )
        # Any task can load any shard, so Spark is free to split the requests for a skewed shard.
        by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        responses = by_shard.mapInArrow(
            lambda batches: _process_lookup_requests(batches, uri), _PACKET_SCHEMA
        )
        count_columns = [
            F.lit(None).cast("long").alias(name) for name in ("n_tokens", "n_known")
        ]
        score_columns = [
            F.lit(None).cast("double").alias(name)
            for name in ("unigram_score", "score")
        ]
        schema = docs.select("doc_id", *count_columns, *score_columns).schema
        unigram_total = _vocabulary(uri).unigram_total
        return responses.groupBy("slice").applyInArrow(
            lambda packets: _aggregate_slice_scores(packets, unigram_total), schema
        )


def _vocabulary(uri: str) -> Vocabulary:
    return Vocabulary(load_parts(f"{uri}/{_VOCABULARY}"))


def _words(batch: pa.RecordBatch) -> EncodedWords:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_words(
    texts: DataFrame, shard_tokens: int, frequent_words: int
) -> tuple[dict[str, bytes], DataFrame]:
    """Return the serialized vocabulary and the ``hash`` and ``count`` of each word it excludes.

    Words with the same count are either all frequent or all rare.
    """

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * _SLICE_BYTES):
            words = _words(batch)
            hashes = np.append(hash_words(words.distinct), -1)
            counts = np.append(np.bincount(words.codes), len(batch))
            yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = texts.mapInArrow(count_partition_words, "hash long, count long")
    staged_counts = stage_table(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), "word-counts"
    )
    is_end_token = F.col("hash") < 0
    totals = staged_counts.rows.agg(
        F.sum("count"), F.sum(F.when(is_end_token, F.col("count")))
    ).first()
    n_tokens, n_end_tokens = (value or 0 for value in totals)

    word_counts = staged_counts.rows.where(~is_end_token)
    # Safe to collect: N tokens have at most sqrt(2N) distinct counts.
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    is_rare = np.cumsum(histogram["words"].to_numpy()) > frequent_words
    max_rare_count = int(histogram["count"].to_numpy()[is_rare].max(initial=0))
    frequent_counts = word_counts.where(F.col("count") > max_rare_count).toArrow()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_tokens / shard_tokens), parallelism)
    hashes = frequent_counts["hash"].to_numpy()
    counts = frequent_counts["count"].to_numpy()
    vocabulary_parts = Vocabulary.encode(
        hashes, counts, n_end_tokens, n_tokens, staged_counts.count, n_shards
    )
    return vocabulary_parts, word_counts.where(F.col("count") <= max_rare_count)


def _extract_trigrams(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Trigrams:
    """Return one trigram per token, with the document's index in the batch as its value."""
    words = _words(batch)
    word_ids = vocabulary.ids(words.distinct)[words.codes]
    token_ids = np.insert(
        word_ids, np.append(0, lengths_to_offsets(words.per_text)), BOUNDARY
    )
    u = token_ids[:-2]
    v = token_ids[1:-1]
    w = token_ids[2:]
    return Trigrams(
        v, w, np.where(v == BOUNDARY, BOUNDARY, u), segment_ids(words.per_text + 1)
    )


def _partition_into_packets(
    trigrams: Trigrams, vocabulary: Vocabulary, slice_id: int = 0
) -> pa.RecordBatch:
    """Partition trigrams into one packet per shard. The input must be sorted by bigram."""
    shard_ids = vocabulary.shard(trigrams.v, trigrams.w)
    order = np.argsort(shard_ids, kind="stable")
    packets = []
    for start, end in pairwise(run_offsets(shard_ids[order])):
        v, w, u, value = trigrams.take(order[start:end])
        packets.append(
            (
                int(shard_ids[order[start]]),
                slice_id,
                pack([*delta_encode(v, w), u, value]),
            )
        )
    return _packets_to_batch(packets)


def _packets_to_batch(packets: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*packets))), ["shard", "slice", "packet"]
    )


def _iter_packets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        packets = (packet.as_py() for packet in batch["packet"])
        yield from zip(batch["shard"].to_pylist(), batch["slice"].to_pylist(), packets)


def _unpack_trigrams(packet: bytes) -> Trigrams:
    v_deltas, w_deltas, u, value = unpack(packet)
    return Trigrams(*delta_decode(v_deltas, w_deltas), u.copy(), value.copy())


def _build_shards(
    texts: DataFrame,
    vocabulary_parts: dict[str, bytes],
    rare_words: DataFrame,
    uri: str,
) -> None:
    spark = texts.sparkSession
    broadcast_parts = spark.sparkContext.broadcast(vocabulary_parts)

    def load_vocabulary() -> Vocabulary:
        return Vocabulary(
            {
                name: np.frombuffer(data, "u1")
                for name, data in broadcast_parts.value.items()
            }
        )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        for batch in split_batches(batches, _SLICE_BYTES):
            trigrams = _extract_trigrams(batch, vocabulary)
            unit_counts = trigrams._replace(value=np.ones_like(trigrams.value))
            yield _partition_into_packets(
                unit_counts.summed(vocabulary.first_rare), vocabulary
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        for shard, packets in groupby(_iter_packets(batches), itemgetter(0)):
            write_parts(f"{uri}/shard-{shard}", _build_shard_parts(packets, vocabulary))
            yield pa.record_batch({"shard": [shard]})

    # Send an empty packet to every shard so that it gets a file even if it has no n-grams.
    empty_packet = pack([np.zeros(0, np.int64)] * len(Trigrams._fields))
    placeholder_packets = spark.range(load_vocabulary().shards).select(
        "id", "id", F.lit(empty_packet)
    )
    packets = texts.mapInArrow(count_trigrams, _PACKET_SCHEMA).union(
        placeholder_packets
    )
    if load_vocabulary().has_rare_words:
        packets = packets.union(
            _build_word_count_packets(texts, rare_words, load_vocabulary)
        )
    by_shard = packets.repartition("shard").sortWithinPartitions("shard")
    by_shard.mapInArrow(write_shards, "shard long").write.format("noop").mode(
        "append"
    ).save()


def _build_word_count_packets(
    texts: DataFrame, rare_words: DataFrame, load_vocabulary: Callable[[], Vocabulary]
) -> DataFrame:
    """Build packets with the hash and count of each distinct rare word in a shard's trigrams."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        for batch in split_batches(batches, _SLICE_BYTES):
            trigrams = _extract_trigrams(batch, vocabulary)
            for word_ids in trigrams[:3]:
                rare_indices = np.flatnonzero(word_ids >= vocabulary.first_rare)
                shard_ids = vocabulary.shard(
                    trigrams.v[rare_indices], trigrams.w[rare_indices]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "hash": word_ids[rare_indices] - vocabulary.first_rare,
                    }
                )

    def pack_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, hashes, counts = (
                batch[name].to_numpy() for name in ("shard", "hash", "count")
            )
            packets = [
                (
                    int(shard_ids[start]),
                    _WORD_COUNTS_SLICE_ID,
                    pack([hashes[start:end], counts[start:end]]),
                )
                for start, end in pairwise(run_offsets(shard_ids))
            ]
            yield _packets_to_batch(packets)

    shard_words = texts.mapInArrow(
        extract_rare_words, "shard long, hash long"
    ).distinct()
    shard_word_counts = shard_words.join(rare_words.hint("merge"), "hash")
    return shard_word_counts.sortWithinPartitions("shard").mapInArrow(
        pack_word_counts, _PACKET_SCHEMA
    )


def _build_shard_parts(
    packets: Iterable[tuple[int, int, bytes]], vocabulary: Vocabulary
) -> dict[str, bytes]:
    """Encode one shard's trie from its trigram and word-count packets, given in any order."""
    rare_word_counts = [np.zeros((2, 0), np.int64)]

    def iter_trigrams() -> Iterator[Trigrams]:
        for _, slice_id, packet in packets:
            if slice_id == _WORD_COUNTS_SLICE_ID:
                rare_word_counts.append(np.array(unpack(packet)))
            else:
                yield _unpack_trigrams(packet)

    trigram_counts = _merged(iter_trigrams(), vocabulary.first_rare)
    hashes, counts = np.hstack(rare_word_counts)
    return Trie.encode(trigram_counts, vocabulary, counts[np.argsort(hashes)])


def _merged(chunks: Iterable[Trigrams], first_rare_id: int) -> Trigrams:
    """Merge counts incrementally, so memory use scales with a shard's distinct trigrams."""
    buffer, n_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_pending += len(chunk.v)
        if n_pending > max(_ROWS_PER_MERGE, len(buffer[0].v)):
            buffer = [Trigrams.concat(buffer).summed(first_rare_id)]
            n_pending = 0
    return Trigrams.concat(buffer).summed(first_rare_id)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's lookup requests, plus its partial results under a negative shard ID."""
    vocabulary = _vocabulary(uri)
    first_slice_id = TaskContext.get().partitionId() << 32
    for slice_id, batch in enumerate(
        split_batches(batches, _SLICE_BYTES), first_slice_id
    ):
        trigrams = _extract_trigrams(batch, vocabulary)
        yield _partition_into_packets(
            trigrams.by_bigram(vocabulary.first_rare), vocabulary, slice_id
        )

        is_frequent = trigrams.w < vocabulary.first_rare
        doc_indices = trigrams.value[is_frequent]
        counts = vocabulary.counts(trigrams.w[is_frequent])
        partial_results = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(trigrams.value),
            **_unigram_sums(doc_indices, counts, len(batch), vocabulary.unigram_total),
        }
        table = pa.table(partial_results)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write(table)
        yield _packets_to_batch([(~slice_id, slice_id, sink.getvalue().to_pybytes())])


def _unigram_sums(
    doc_indices: np.ndarray, counts: np.ndarray, n_docs: int, unigram_total: float
) -> dict:
    return {
        "n_known": np.bincount(doc_indices[counts > 0], minlength=n_docs),
        "unigram_score": np.bincount(
            doc_indices, np.log10((counts + UNSEEN_PSEUDOCOUNT) / unigram_total), n_docs
        ),
    }


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(uri)
    for shard, packets in groupby(_iter_packets(batches), itemgetter(0)):
        if shard < 0:
            yield _packets_to_batch(list(packets))
            continue
        trie = Trie(load_parts(f"{uri}/shard-{shard}"), vocabulary)
        requests = {}
        n_pending = 0
        for _, slice_id, packet in packets:
            if n_pending >= _ROWS_PER_LOOKUP:
                yield _build_lookup_responses(
                    trie, shard, requests, vocabulary.first_rare
                )
                requests, n_pending = {}, 0
            requests[slice_id] = _unpack_trigrams(packet)
            n_pending += len(requests[slice_id].v)
        yield _build_lookup_responses(trie, shard, requests, vocabulary.first_rare)


def _build_lookup_responses(
    trie: Trie, shard: int, requests: dict[int, Trigrams], first_rare_id: int
) -> pa.RecordBatch:
    """Build one response per slice, with per-document score sums and rare-word counts.

    Every word is the ``v`` of the next token's trigram, so its count is returned exactly once.
    """
    terms, counts = trie.look_up(Trigrams.concat(list(requests.values())))
    terms = np.rint(terms / _SCORE_UNIT)
    bounds = pairwise(
        lengths_to_offsets([len(trigrams.v) for trigrams in requests.values()])
    )
    responses = []
    for (slice_id, trigrams), (start, end) in zip(requests.items(), bounds):
        score_units = np.bincount(trigrams.value, terms[start:end]).astype(np.int64)
        doc_indices = np.flatnonzero(score_units)
        is_rare = trigrams.v >= first_rare_id
        encoded_scores = [
            np.diff(doc_indices, prepend=0),
            np.abs(score_units[doc_indices]),
            score_units[doc_indices] > 0,
        ]
        rare_word_columns = [trigrams.value[is_rare], counts[start:end][is_rare]]
        responses.append((shard, slice_id, pack([*encoded_scores, *rare_word_columns])))
    return _packets_to_batch(responses)


def _aggregate_slice_scores(packets: pa.Table, unigram_total: float) -> pa.Table:
    """Combine a slice's partial results with the shard responses to get its final scores."""
    partial_results, *responses = packets.sort_by("shard")["packet"].to_pylist()
    result = pa.ipc.open_stream(partial_results).read_all()
    score_units = np.zeros(len(result), np.int64)
    rare_word_counts = []
    for index_deltas, magnitudes, is_positive, *rare_word_columns in map(
        unpack, responses
    ):
        score_units[np.cumsum(index_deltas)] += np.where(
            is_positive, magnitudes, -magnitudes
        )
        rare_word_counts.append(np.array(rare_word_columns))
    for name, sums in _unigram_sums(
        *np.hstack(rare_word_counts), len(result), unigram_total
    ).items():
        column_index = result.column_names.index(name)
        result = result.set_column(
            column_index, name, pa.array(result[name].to_numpy() + sums)
        )
    scores = result["unigram_score"].to_numpy() + score_units * _SCORE_UNIT
    return result.append_column("score", pa.array(scores))
