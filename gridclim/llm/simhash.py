"""Group near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, min_by, struct

from gridclim.frames import broadcast_if_small
from gridclim.llm.arrays import sizes_to_offsets, segment_indices
from gridclim.llm.hamming import find_spanning_edges
from gridclim.llm.tables import exclude_doc_ids
from gridclim.llm.tasks import map_text
from gridclim.llm.words import SPACE, Words
from gridclim.operators.components import connected_components
from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint, checkpoint_with_count

SEED = 42


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, by strict majority vote on each bit of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are space-joined and hashed
    with XXH64, duplicates included. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search, so a
    large group of exact duplicates costs only one entry. Only ids and fingerprints are shuffled.

    Null and empty texts have fingerprint 0 and are linked like any other. Texts are never
    truncated, and duplicate rows are preserved. Rows with a null id are linked too;
    ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces empty output.
    """
    clustered = _with_representatives(documents, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id.

    All columns are preserved. A row with a null id is kept only if every id in its group is null.
    Ties are broken by fingerprint and then by text, both ascending. Texts in different groups are
    deduplicated independently, even if they share an id.
    """
    clustered = _with_representatives(documents, shingle_words, max_distance)
    is_representative = _dedup_sort_key() == col("leader")
    flagged_ids = checkpoint(
        clustered.groupBy("doc_id")
        .agg(bool_or(is_representative).alias("stays"), F.count("*").alias("n_rows"))
        .filter(~col("stays") | (col("n_rows") > 1) | isnull("doc_id"))
    )
    deduplicated = exclude_doc_ids(
        documents.filter(col("doc_id").isNotNull()), flagged_ids
    )
    ambiguous_ids = flagged_ids.filter("stays").select(
        col("doc_id").alias("ambiguous_id")
    )
    n_ambiguous = ambiguous_ids.count()
    if not n_ambiguous:
        return deduplicated

    # A duplicate or null id does not identify the row to keep, so recompute those fingerprints.
    join_condition = col("doc_id").eqNullSafe(col("ambiguous_id"))
    candidates = (
        documents.select("doc_id", "text", struct("*").alias("row"))
        .join(
            broadcast_if_small(ambiguous_ids, n_ambiguous), join_condition, "left_semi"
        )
        .withColumn("fingerprint", simhash_fingerprint("text", shingle_words))
        .groupBy(_dedup_sort_key().alias("leader"))
        .agg(min_by("row", struct("text")).alias("row"))
    )
    leaders = clustered.select("leader").distinct()
    return deduplicated.union(
        candidates.join(leaders, "leader", "left_semi").select("row.*")
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``leader`` (its group's lowest sort key)."""
    fingerprints = checkpoint(
        documents.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    count = F.count("*").alias("count")
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), count)
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    duplicates = checkpoint(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("root").isNotNull() | (col("count") > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = duplicates.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("leader"), count
    )
    leader_lookup = join_lookup(duplicates, *checkpoint_with_count(leaders), "root")[
        "fingerprint", "leader", "count"
    ]
    clustered = join_lookup(
        fingerprints, *checkpoint_with_count(leader_lookup), "fingerprint"
    )
    return clustered.withColumn("leader", coalesce("leader", _dedup_sort_key()))


def _dedup_sort_key() -> Column:
    """Build a sort key that orders rows by id (nulls last) and then by fingerprint."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.as_written(texts)
    # Keep exactly one space after each word so that every shingle is a slice of the buffer.
    codes = np.frombuffer(words.data.lower(), np.uint8)
    keep_mask = codes != SPACE
    keep_mask[words.ends] = True
    buffer = codes[keep_mask].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, shingle_idx = segment_indices(n_shingles)
    start_word = words.bounds[text_idx] + shingle_idx
    end_word = np.minimum(start_word + shingle_words, words.bounds[text_idx + 1])
    spans = zip(offsets[start_word].tolist(), (offsets[end_word] - 1).tolist())
    shingles = [buffer[start:stop] for start, stop in spans]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_idx)
    )

    # Counting byte values first takes an eighth as many steps as counting bits directly.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = text_idx * 256
    n_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=n_bins).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
