"""Pack tokenised documents into sequences of equal length and nearly equal training cost.

With attention masked between documents, a sequence of one long document costs more than one of
many short ones, and the slowest sequence in a step stalls all devices. To balance the load,
documents are assigned longest first to the lowest-cost sequence with enough free capacity.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gridclim.frames import broadcast_if_small, repartition_across_cores, union_all
from gridclim.llm.arrays import sizes_to_offsets, segment_indices
from gridclim.llm.tasks import Batches, select_id_and_text
from gridclim.llm.tokenizer import PreTokens, BroadcastTokenizer
from gridclim.runtime import checkpoint

_PARTS_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids binary"
)

# Each task clears its pre-token cache once it exceeds this many entries.
_MAX_CACHE_SIZE = 600_000

# Rows with the same doc_id are salted with a copy number once they exceed this fraction of a pool.
_HEAVY_SHARE = 1 / 8
_COPY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for ``n`` tokens that attend to each other: ``a n + b n²``.

    The default ratio matches a causal transformer of width 4096, whose dense layers take
    24 × width² operations per token and whose attention takes 2 × width × n.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 4096)

    def __call__(self, n_tokens):
        return n_tokens * (self.linear + self.quadratic * n_tokens)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    A document consists of its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece
    holds ``length`` tokens beginning at ``start``, stored as little-endian 32-bit ``ids``, and is
    placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which are balanced
    independently and in parallel. Each pool uses the minimum number of sequences, so it has less
    than one sequence of padding. Token ids are shuffled once.

    Null or empty text produces only the EOS token. Documents longer than a sequence are split
    first, and their parts may go to different pools. Rows with a duplicate or null id are all
    packed, and large groups of identical rows are salted across all pools. Ties in length are
    broken by id, so the result does not depend on the input partitioning. Other columns are
    ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = BroadcastTokenizer.read(documents.sparkSession, tokenizer_path)
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(eos_id))
    texts = select_id_and_text(documents)
    sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + 16).alias("size"), count("*").alias("n_rows")
    )
    is_hot_key = (col("n_rows") > 1) & (col("size") > _HEAVY_SHARE * pool_bytes)
    n_bytes, n_hot_keys = sizes.agg(
        zeroifnull(F.sum("size")), count_if(is_hot_key)
    ).first()
    n_pools = n_bytes // pool_bytes + 1

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        for batch, pre_tokens in tokenizer.split_slices(batches):
            ids, offsets = _encode_texts(pre_tokens, cache, id_type)
            yield _split_documents(
                batch["doc_id"], np.insert(ids, offsets[1:], eos_id), offsets, capacity
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, id_type, capacity, cost)

    if n_hot_keys:
        hot_keys = checkpoint(
            sizes.filter(is_hot_key).select(col("doc_id").alias("heavy_id"))
        )
        join_condition = col("doc_id").eqNullSafe(col("heavy_id"))
        regular_parts, hot_parts = (
            texts.join(
                broadcast_if_small(hot_keys, n_hot_keys), join_condition, how
            ).mapInArrow(tokenize, _PARTS_SCHEMA)
            for how in ("left_anti", "left_semi")
        )
        parts = union_all([regular_parts, _number_duplicates(hot_parts)])
    else:
        parts = texts.mapInArrow(tokenize, _PARTS_SCHEMA).withColumn(
            "copy", lit(None).cast("long")
        )
    pool_id = pmod(xxhash64("doc_id", "start", "ids", "copy"), lit(n_pools))
    pools = parts.withColumn("pool", pool_id).drop("copy").groupBy("pool")
    return pools.applyInArrow(pack_pool, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, piece ``lengths`` and total cost."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", ids.alias("ids"), lengths, "cost")


def assign_to_sequences(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign items to sequences, yielding (item, start, length, sequence, offset).

    ``lengths`` must be sorted in descending order. Each item goes to the lowest-cost sequence that
    can hold it. If none can, it fills the sequence with the most free space, and the remainder is
    assigned in the same way.
    """
    n_sequences = -(-sum(lengths) // capacity)
    cost_heap = [(0.0, sequence, capacity) for sequence in range(n_sequences)]
    # Max-heap by free space of sequences too full for an earlier item, deferred until one fits.
    space_heap: list[tuple[int, float, int]] = []
    for item, length in enumerate(lengths):
        remaining = length
        while remaining:
            while space_heap and -space_heap[0][0] >= remaining:
                neg_free_space, total_cost, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (total_cost, sequence, -neg_free_space))
            while cost_heap and cost_heap[0][2] < remaining:
                total_cost, sequence, free_space = heapq.heappop(cost_heap)
                heapq.heappush(space_heap, (-free_space, total_cost, sequence))
            if cost_heap:
                total_cost, sequence, free_space = heapq.heappop(cost_heap)
            else:
                neg_free_space, total_cost, sequence = heapq.heappop(space_heap)
                free_space = -neg_free_space
            piece_length = min(remaining, free_space)
            yield item, length - remaining, piece_length, sequence, capacity - free_space
            remaining -= piece_length
            if piece_length < free_space:
                heapq.heappush(
                    cost_heap,
                    (
                        total_cost + cost(piece_length),
                        sequence,
                        free_space - piece_length,
                    ),
                )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers the rows within each group of duplicates.

    Rows are counted and then exploded, because a window would send a whole group to one task.
    """
    last_copy = col("count") - 1
    batch_starts = F.sequence(lit(0), last_copy, lit(_COPY_BATCH_SIZE))
    batches = df.groupBy(*df.columns).count().withColumn("first", explode(batch_starts))
    copy_numbers = F.sequence(
        "first", least(col("first") + (_COPY_BATCH_SIZE - 1), last_copy)
    )
    return repartition_across_cores(batches).select(
        *df.columns, explode(copy_numbers).alias("copy")
    )


def _encode_texts(
    pre_tokens: PreTokens, cache: dict[str, bytes], id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    if len(cache) > _MAX_CACHE_SIZE:
        cache.clear()
    unique_pre_tokens = pre_tokens.distinct.to_numpy(zero_copy_only=False).tolist()
    cache_misses = [
        pre_token for pre_token in unique_pre_tokens if pre_token not in cache
    ]
    encoded = (
        array(id_type.char, ids).tobytes()
        for ids in pre_tokens.parts.encode(cache_misses)
    )
    cache.update(zip(cache_misses, encoded))
    packed = pa.array(list(map(cache.get, unique_pre_tokens)), pa.binary())
    ids, offsets = _unpack_ids(packed.take(pre_tokens.of_texts.values), id_type)
    return ids, offsets[pre_tokens.of_texts.offsets.to_numpy()].astype(np.int64)


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into parts of at most ``capacity`` tokens. ``offsets`` exclude EOS tokens."""
    doc_tokens = np.diff(offsets) + 1
    doc_idx, part_idx = segment_indices(-(-doc_tokens // capacity))
    start = part_idx * capacity
    parts = _ids_to_binary(ids, np.minimum(doc_tokens[doc_idx] - start, capacity))
    columns = [doc_ids.take(doc_idx), start, doc_tokens[doc_idx], parts]
    return pa.record_batch(columns, ["doc_id", "start", "doc_tokens", "ids"])


def _pack_pool(
    pool: pa.Table, id_type: np.dtype, capacity: int, cost: AttentionCost
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pool = pool.append_column("size", pc.binary_length(pool["ids"]))
    pool = pool.sort_by([("size", "descending"), *tie_breakers])
    ids, token_offsets = _unpack_ids(
        pool["ids"].cast(pa.binary()).combine_chunks(), id_type
    )
    assignments = np.array(
        list(assign_to_sequences(np.diff(token_offsets).tolist(), capacity, cost))
    )
    item, piece_start, length, sequence, offset = assignments.T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(item),
            "start": pool["start"].to_numpy()[item] + piece_start,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(item),
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
            "offset": offset,
            "cost": cost(length.astype(float)),
            "ids": _ids_to_binary(ids.astype("<u4"), length),
        }
    )


def _unpack_ids(
    packed: pa.BinaryArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the token ids, and the element offsets. ``packed`` must not be sliced."""
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int32, len(packed) + 1) // id_type.itemsize
    )
    return np.frombuffer(data_buffer, id_type, offsets[-1]), offsets


def _ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = (sizes_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
