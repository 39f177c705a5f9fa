"""Compute exact token counts per document without materialising its token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, octet_length

from gridclim.llm.arrays import segment_sums
from gridclim.llm.tables import materialise_as_parquet
from gridclim.llm.tasks import Batches, select_id_and_text
from gridclim.llm.tokenizer import PreTokens, BroadcastTokenizer
from gridclim.operators.salting import ROWS_PER_SALT, HotKeySalts

# Maximum length of a broadcast pre-token, which bounds the broadcast in bytes as well as rows.
_BROADCAST_BYTES = 48

_FREQUENCIES_SCHEMA = (
    "row long, doc_id long, pre_token string, frequency long, n_bytes long"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_broadcast: int = 500_000,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, adding no special tokens.

    Each distinct pre-token in the corpus is encoded once. Its subword count is joined to the
    per-document frequencies and summed. Up to ``max_broadcast`` of the most frequent pre-tokens
    use a map-side join. Only the rest are shuffled, and hot keys with over ``rows_per_salt``
    occurrences, such as a long line of dashes, are salted.

    A null or empty text has zero bytes and zero tokens. Texts are never truncated. Rows with a
    duplicate or null id are counted separately.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = BroadcastTokenizer.read(documents.sparkSession, tokenizer_path)
    texts = select_id_and_text(documents)
    vocabulary = materialise_as_parquet(piece_counts(texts, tokenizer), "pre-tokens")
    is_frequent = _is_frequent_pre_token(vocabulary, max_broadcast)
    frequent_vocab = (
        vocabulary.filter(is_frequent).select("pre_token", "n_pieces").toArrow()
    )
    counts = materialise_as_parquet(
        _per_document_frequencies(texts, tokenizer, frequent_vocab), "pre-token-uses"
    )

    frequent_totals = counts.filter(col("pre_token").isNull())
    rare_vocab = vocabulary.filter(~is_frequent).withColumnRenamed("frequency", "count")
    salts = HotKeySalts.for_counts(rare_vocab, ["pre_token"], rows_per_salt)
    rare_counts = salts.left_join(
        counts.filter(col("pre_token").isNotNull()), rare_vocab.drop("count")
    )
    return (
        frequent_totals.withColumn("n_pieces", lit(1))
        .unionByName(rare_counts)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(col("frequency") * col("n_pieces")).alias("n_tokens"),
        )
        .drop("row")
    )


def piece_counts(texts: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``frequency`` and subword count ``n_pieces``."""

    def count_pre_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, pre_tokens in tokenizer.split_slices(batches):
            counts = np.bincount(
                pre_tokens.of_texts.values.to_numpy(),
                minlength=len(pre_tokens.distinct),
            )
            yield pa.record_batch(
                [pre_tokens.distinct, counts], ["pre_token", "frequency"]
            )

    def add_piece_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer_parts = None
        for batch in batches:
            tokenizer_parts = tokenizer_parts or tokenizer.load()
            n_pieces = map(len, tokenizer_parts.encode(batch["pre_token"].to_pylist()))
            yield batch.append_column("n_pieces", pa.array(n_pieces, pa.int32()))

    return (
        texts.mapInArrow(count_pre_tokens, "pre_token string, frequency long")
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(add_piece_counts, "pre_token string, frequency long, n_pieces int")
    )


def _is_frequent_pre_token(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short pre-tokens."""
    is_short = octet_length("pre_token") <= _BROADCAST_BYTES
    bucket = floor(8 * log2("frequency"))
    histogram = vocabulary.filter(is_short).groupBy(bucket).count().collect()
    cumulative_count = 0
    for bucket_id, count in sorted(histogram, reverse=True):
        cumulative_count += count
        if cumulative_count > limit:
            return is_short & (bucket > bucket_id)
    return is_short


def _per_document_frequencies(
    texts: DataFrame, tokenizer: BroadcastTokenizer, frequent_vocab: pa.Table
) -> DataFrame:
    """Count the occurrences of each rare pre-token in each text.

    Each text also gets a summary row with a null pre-token, holding its id, its byte length and,
    in ``frequency``, the total subword count of its frequent pre-tokens. ``row`` is a surrogate key
    that may change on task retry, so the result must be materialised before it is shuffled.
    """
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        frequent_vocab.combine_chunks()
    )

    def join_frequent_vocab(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_row_id = TaskContext.get().partitionId() << 33
        for batch, pre_tokens in tokenizer.split_slices(batches):
            yield from _count_slice_pre_tokens(
                batch, first_row_id, pre_tokens, broadcast_vocab.value
            )
            first_row_id += batch.num_rows

    return texts.mapInArrow(join_frequent_vocab, _FREQUENCIES_SCHEMA)


def _count_slice_pre_tokens(
    batch: pa.RecordBatch,
    first_row_id: int,
    pre_tokens: PreTokens,
    frequent_vocab: pa.Table,
) -> Iterator[pa.RecordBatch]:
    columns = ["row", "doc_id", "pre_token", "frequency", "n_bytes"]
    parent_indices = pc.list_parent_indices(pre_tokens.of_texts).to_numpy()
    occurrences = parent_indices << 32 | pre_tokens.of_texts.values.to_numpy()
    pairs, frequency = np.unique(occurrences, return_counts=True)
    text_idx = pairs >> 32
    pre_token_idx = pairs & 0xFFFFFFFF

    piece_lookup = frequent_vocab["n_pieces"].take(
        pc.index_in(pre_tokens.distinct, frequent_vocab["pre_token"])
    )
    n_pieces = piece_lookup.fill_null(-1).to_numpy()[pre_token_idx]
    offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
    frequent_totals = segment_sums(frequency * np.maximum(n_pieces, 0), offsets)
    n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
    row_ids = first_row_id + np.arange(batch.num_rows)
    null_tokens = pa.nulls(batch.num_rows, pa.string())
    yield pa.record_batch(
        [row_ids, batch["doc_id"], null_tokens, frequent_totals, n_bytes], columns
    )

    rare_idx = np.flatnonzero(n_pieces < 0)
    tokens = pre_tokens.distinct.take(pre_token_idx[rare_idx])
    nulls = pa.nulls(len(rare_idx), pa.int64())
    yield pa.record_batch(
        [row_ids[text_idx[rare_idx]], nulls, tokens, frequency[rare_idx], nulls],
        columns,
    )
