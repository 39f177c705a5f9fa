"""Personal data by pattern and by CRF. Every name, number and key is made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridclim.llm import queries
from gridclim.llm.pii import PiiModel
from gridclim.llm.pii_patterns import KINDS, pattern_spans
from gridclim.llm.semi_crf import OUTSIDE_LABEL, Lattice, best_segmentation
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_document_texts,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(v // 10 + v % 10 for v in weighted) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [*"a@.- +(1", "0255", "256", "1.2.", "b.c", "4111 1111", "1111"]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.for_corpus(
        create_documents_df(spark, [prose(80, seed) for seed in range(300)])
    )


def evaluate_column(spark, column, texts):
    result_df = create_documents_df(spark, texts).select(
        "doc_id", column.alias("value")
    )
    return [value for _, value in collect_sorted(result_df, "doc_id", "value")]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text.encode()) == find_reference_spans(text)


def test_very_long_words_and_numbers_take_linear_time():
    assert not pattern_spans(
        b"a" * 10**6 + b" @x.y " + b"1" * 10**6 + b".1.1.1" + b" @a.b" * 10**5
    )


def generate_segmentations(starts, ends, n_kinds, min_start=0):
    """Yield every ordered list of non-overlapping (segment, kind) pairs from ``min_start`` onwards."""
    yield []
    for segment in np.flatnonzero(starts >= min_start):
        for rest in generate_segmentations(starts, ends, n_kinds, ends[segment]):
            yield from ([(segment, kind), *rest] for kind in range(n_kinds))


@pytest.mark.parametrize("seed", range(8))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    starts, ends = np.array(
        [(a, b) for a in range(6) for b in range(a + 1, min(a + 4, 7))]
    ).T
    scores = rng.normal(-seed / 2, 2, (len(starts), 2))
    transitions = rng.normal(size=(3, 2))
    paths = list(generate_segmentations(starts, ends, 2))
    path_scores = []
    segment_counts = []
    transition_counts = []
    for path in paths:
        segment_counts.append(np.zeros_like(scores))
        transition_counts.append(np.zeros_like(transitions))
        for previous, (segment, kind) in zip([None, *path], path):
            is_adjacent = previous and ends[previous[0]] == starts[segment]
            segment_counts[-1][segment, kind] += 1
            transition_counts[-1][
                previous[1] if is_adjacent else OUTSIDE_LABEL, kind
            ] += 1
        path_scores.append(
            (segment_counts[-1] * scores).sum()
            + (transition_counts[-1] * transitions).sum()
        )
    assert (
        best_segmentation(starts, ends, scores, transitions)
        == paths[np.argmax(path_scores)]
    )
    expectations = Lattice(np.zeros_like(starts), starts, ends).expectations(
        scores, transitions
    )
    for actual, counts in zip(expectations, (segment_counts, transition_counts)):
        np.testing.assert_allclose(
            actual, np.average(counts, 0, np.exp(path_scores)), atol=1e-9
        )


def test_redacts_unseen_entities_and_preserves_similar_non_pii(spark, model):
    cases = {
        "my name is Ingrid Quaglia": "my name is [NAME]",
        "ask Dr. Zebulon": "ask Dr. [NAME]",
        "lives at 714 Juniper Street": "lives at [ADDRESS]",
        "call (202) 555-0143": "call [TELEPHONE]",
        "born on 1971-04-12": "born on [BIRTHDATE]",
        "SSN 000-12-3456": "SSN [SSN]",
        "password=0a1b2c3d4e5f60718a": "password=[SECRET]",
        "né jo.1@mail.example 10.0.0.1": "né [EMAIL] [IP]",
        "+1 202 555 0143 and 4111-1111-1111-1111": "[PHONE] and [CARD]",
        "1.2.3.4@mail.example": "[EMAIL]",
    }
    cases |= {
        text: text for text in ["published on 1971-04-12", "version 3.11.2", "page 714"]
    }
    add_context = f"{prose(20, 1)} {{}} {prose(20, 2).lower()}".format
    texts = list(map(add_context, cases))
    expected = list(map(add_context, cases.values()))
    assert evaluate_column(spark, model.redact(), texts) == expected


def test_clean_and_edge_case_texts_have_no_spans_and_offsets_use_code_points(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(200, seed) for seed in range(500, 600)),
        "😀é " * 99_999 + "a@b.c",
    ]
    *clean_text_spans, long_text_spans = evaluate_column(spark, model.spans(), texts)
    assert not any(clean_text_spans)
    assert long_text_spans == [("email", 299_997, 300_002)]


def test_model_trains_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    assert empty_df.select(PiiModel.for_corpus(empty_df, 200).spans()).isEmpty()


def test_sample_corpus_spans_match_reference(spark, medium_data):
    texts = read_document_texts(medium_data)
    rows = queries.pii_spans(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    n_docs_with_extra_spans = 0
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        has_secret = bool(re.search("password=|token = |AKIA", texts[row.doc_id]))
        assert ("secret" in row.spans) == has_secret
        n_docs_with_extra_spans += row.spans != serialised_spans
    assert n_docs_with_extra_spans < 0.04 * len(rows)
