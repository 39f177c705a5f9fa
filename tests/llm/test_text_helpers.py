"""Test the array and word helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridclim.llm import tasks
from gridclim.llm.arrays import HashIndex
from gridclim.llm.tasks import map_text, sum_arrays, text_slices
from gridclim.llm.words import Words

fast_settings = settings(max_examples=150, deadline=None, database=None)
hashes = st.sampled_from([0, 1, 2, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1)


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b" * 7, "é" * 30, "\0", " ", "\n"])).map(
            "".join
        )
    )
)
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    words = Words.as_written(pa.array(texts, pa.string()))
    word_bytes = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    words_by_text = [
        word_bytes[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_by_text == [text.encode().split() for text in texts]
    assert (
        len(set(word_bytes))
        == len(set(words.hashes()))
        == len(set(zip(word_bytes, words.hashes())))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["«Été»—it’s。OK_2"]))
    assert words.data.decode().split() == ["été", "it", "s", "ok", "2"]


@fast_settings
@given(st.sets(hashes), st.lists(hashes))
def test_hash_index_finds_only_indexed_keys(keys, extra_keys):
    keys, lookup_keys = sorted(keys), [*keys, *extra_keys]
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert list(positions) == [
        keys.index(key) if key in keys else len(keys) for key in lookup_keys
    ]


def test_text_slices_are_bounded_and_preserve_all_rows():
    texts = ["x" * size for size in (0, 4, 4, 4, 50, 0, 1)]
    slices = text_slices([pa.record_batch({"text": texts})], size=8)
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:3],
        texts[3:5],
        texts[5:],
    ]


def test_map_text_replaces_invalid_utf8(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        invalid_utf8_df.select(map_text("text", lambda texts: texts, "string")).first()[
            0
        ]
        == "a�"
    )


def test_arrays_are_summed_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_FAN_IN", 3)
    monkeypatch.setattr(tasks, "_PART_BYTES", 16)

    def count_remainders(acc, batches):
        for batch in batches:
            acc += np.bincount(batch["id"].to_numpy() % 4, minlength=4)

    totals = sum_arrays(spark.range(0, 402, 1, 90), count_remainders, (4,), int)
    assert list(totals) == [101, 101, 100, 100]
