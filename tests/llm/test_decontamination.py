"""Tests for decontamination: leaks injected into synthetic documents, and recall against brute force."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridclim.llm import queries
from gridclim.llm.decontamination import (
    BenchmarkIndex,
    LeakThresholds,
    lcs_length,
    decontaminate,
    find_leaks,
)
from gridclim.llm.latent_space import LatentSpace
from gridclim.llm.tasks import select_id_and_text
from gridclim.llm.words import Words
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_rows,
    read_document_texts,
)

BENCHMARK_ITEMS = [
    prose(n_words, 1000 + n_words)
    for n_words in (8, 11, 15, 20, 31, 33, 47, 64, 90, 300)
]


def create_benchmark_df(spark, texts, **columns):
    ids = pa.array(range(len(texts)), pa.int64())
    columns |= {"item_id": ids, "text": pa.array(texts, "string")}
    return spark.createDataFrame(pa.table(columns))


def surround_with_prose(passage, seed):
    return f"{prose(seed % 50, seed)} {passage} {prose(seed % 7 * 20, -seed)}"


def perturb_text(text, seed):
    """Replace every sixth word and insert an extra word after every ninth."""
    words = [
        f"new{i}" if i % 6 == seed % 6 else word for i, word in enumerate(text.split())
    ]
    return " ".join(word + " indeed" * (i % 9 == 8) for i, word in enumerate(words))


def collect_leaked_item_ids(leaks_df):
    return [
        item_ids for _, item_ids in collect_sorted(leaks_df, "doc_id", "leaks.item_id")
    ]


@pytest.mark.parametrize("block_bytes", [2000, 10**6])
def test_detects_leaks_at_any_offset_without_false_positives(spark, block_bytes):
    contaminated = [
        surround_with_prose(BENCHMARK_ITEMS[seed % 10].upper().replace(".", "…"), seed)
        for seed in range(100)
    ]
    contaminated.append(f"{prose(100_000, 1)} {BENCHMARK_ITEMS[0]}")
    clean = [*EDGE_CASE_TEXTS, *(prose(400, seed) for seed in range(2000, 2200))]
    benchmark_df = create_benchmark_df(spark, [*BENCHMARK_ITEMS, None, "", "one"])
    documents_df = create_documents_df(spark, contaminated + clean)
    leaks_df = find_leaks(
        documents_df, benchmark_df.union(benchmark_df), block_bytes=block_bytes
    )
    assert collect_leaked_item_ids(leaks_df) == [[seed % 10] for seed in range(101)] + [
        []
    ] * len(clean)


def test_paraphrase_recall_against_brute_force(spark, medium_data):
    items = [row["text"] for row in read_rows(medium_data, "benchmark")]
    base_texts = list(read_document_texts(medium_data).values())
    texts = [
        f"{base_text[:900]} {perturb_text(items[i % len(items)], i)} {base_text[900:]}"
        for i, base_text in enumerate(base_texts[:200])
    ]
    documents_df = create_documents_df(spark, texts + base_texts[200:])
    benchmark_df = create_benchmark_df(spark, items)
    benchmark_table = benchmark_df.toArrow().append_column(
        "answer", pa.array([""] * len(items))
    )
    index = BenchmarkIndex.build(
        LatentSpace.fit(select_id_and_text(documents_df)), benchmark_table
    )
    hashed_texts = [
        Words.normalised(pa.array([text])).hashes().tolist() for text in texts
    ]
    expected = {
        (doc_id, item.item_id)
        for doc_id, word_hashes in enumerate(hashed_texts)
        for item in index.items
        if item.verify(word_hashes, LeakThresholds())
    }
    leaks = collect_leaked_item_ids(find_leaks(documents_df, benchmark_df))
    actual = {
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(leaks[:200])
        for item_id in item_ids
    }
    assert len(expected) >= 190
    assert len(actual & expected) >= 0.9 * len(expected)


def test_weak_match_requires_nearby_answer(spark):
    weak_match = " ".join(
        word if i % 3 else "other" for i, word in enumerate(BENCHMARK_ITEMS[6].split())
    )
    documents_df = create_documents_df(
        spark, [f"{weak_match} Quux 42", f"{weak_match} Quux 41", prose(9000, 1)]
    )
    benchmark_df = create_benchmark_df(spark, [BENCHMARK_ITEMS[6]], answer=["quux, 42"])
    assert collect_leaked_item_ids(find_leaks(documents_df, benchmark_df)) == [
        [0],
        [],
        [],
    ]


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, medium_data):
    items = {row["item_id"]: row["text"] for row in read_rows(medium_data, "benchmark")}
    leaks = dict(
        collect_sorted(
            queries.benchmark_leaks(spark, medium_data), "doc_id", "leaks.item_id"
        )
    )
    verbatim_leaks = {
        doc_id: {item_id for item_id, item in items.items() if item in text}
        for doc_id, text in read_document_texts(medium_data).items()
    }
    assert all(
        item_ids <= set(leaks[doc_id]) for doc_id, item_ids in verbatim_leaks.items()
    )
    assert (
        0
        < sum(map(bool, leaks.values()))
        <= 1.2 * sum(map(bool, verbatim_leaks.values()))
    )


def test_decontaminate_preserves_columns_and_duplicates_and_handles_empty_tables(spark):
    documents_df = create_documents_df(
        spark,
        [BENCHMARK_ITEMS[3], BENCHMARK_ITEMS[3], None, None, "fine"],
        [1, 1, 2, 2, None],
    )
    clean_df = decontaminate(documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert (clean_df.columns, collect_sorted(clean_df, "doc_id")) == (
        documents_df.columns,
        [None, 2, 2],
    )
    assert decontaminate(documents_df, create_benchmark_df(spark, [])).count() == 5
    assert find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, [])
    ).isEmpty()


def test_svd_recovers_largest_singular_value(spark):
    words = [f"word{i}" for i in range(32)]
    texts = [" ".join(random.Random(seed).sample(words, 32)) for seed in range(50)]
    texts += [f"single{i}" for i in range(50)]
    space = LatentSpace.fit(select_id_and_text(create_documents_df(spark, texts)))
    idf = space.rarity(Words.normalised(pa.array(texts[:1])).hashes())
    assert space.singular_values[0] == pytest.approx(
        (50 * (idf**2).sum()) ** 0.5, rel=0.01
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(item, words):
    row = [0] * (len(item) + 1)
    for word in words:
        prev_row, row = row, [0]
        for i, item_word in enumerate(item):
            row.append(
                prev_row[i] + 1 if item_word == word else max(prev_row[i + 1], row[i])
            )
    position_masks = {
        word: sum(1 << i for i, item_word in enumerate(item) if item_word == word)
        for word in item
    }
    assert lcs_length(position_masks, len(item), words) == row[-1]
