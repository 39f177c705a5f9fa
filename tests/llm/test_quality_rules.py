"""Tests for text counts against a Python reference, and for the calibrated thresholds' risk bound."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit

from gridclim.llm import queries
from gridclim.llm.quality_rules import (
    COUNT_COLUMNS,
    RiskLimit,
    apply_rules,
    clopper_pearson_upper_bound,
)
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    create_labels_df,
    prose,
    read_document_texts,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def collect_counts(verdicts_df):
    return collect_sorted(verdicts_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed")


def test_only_base_rules_apply_without_labels(spark):
    nine_words = "a b c d e f g h i"
    boundary_texts = [
        f"{nine_words} {prose(n_filler_words, 1)} {nine_words}"
        for n_filler_words in (42, 41)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        nine_words,
        nine_words,
        "z " * 8,
        "z " * 9,
        junk(40, 1),
        prose(20, 2),
    ]
    documents_df = create_documents_df(spark, texts).withColumn(
        "lang", lit(None).cast("string")
    )
    verdicts_df = apply_rules(documents_df, create_labels_df(spark, []), "lang")
    assert collect_counts(verdicts_df) == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert set(collect_sorted(verdicts_df, "kept != base_failed", "risk_bound")) == {
        (True, None)
    }


def test_sample_corpus_counts_match_reference(spark, medium_data):
    verdicts_df = queries.quality_rule_verdicts(spark, medium_data)
    assert collect_counts(verdicts_df) == sorted(
        (doc_id, *compute_reference_counts(t))
        for doc_id, t in read_document_texts(medium_data).items()
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_thresholds_are_calibrated_per_stratum(spark):
    # In "code", some high-quality texts contain symbols too. "rare" has too few labels to calibrate.
    cases = (
        [(None, prose, 1)] * 300 + [(None, junk, 0)] * 300 + [("code", prose, 1)] * 200
    )
    cases += (
        [("code", junk, 1)] * 40 + [("rare", prose, 1)] * 9 + [("rare", junk, 0)] * 9
    )
    langs, text_generators, labels = zip(*cases)
    documents_df = create_documents_df(
        spark, [generate(40, seed) for seed, generate in enumerate(text_generators)]
    )
    documents_df = documents_df.withColumn(
        "lang", get(lit(list(langs)), col("doc_id").cast("int"))
    )
    verdicts_df = apply_rules(
        documents_df, create_labels_df(spark, labels), "lang", RiskLimit(0.05, 0.95)
    )
    rows = verdicts_df.collect()
    rejected_counts = Counter(cases[row.doc_id] for row in rows if not row.kept)
    assert rejected_counts == {(None, junk, 0): 300}
    assert all(row.risk_bound <= 0.05 for row in rows if langs[row.doc_id] is None)
    assert all(row.risk_bound is None for row in rows if langs[row.doc_id] == "rare")


def test_handles_duplicate_rows_and_empty_tables(spark):
    duplicates_df = create_documents_df(spark, [prose(30, 1)] * 3, [1, 1, None])
    verdicts_df = apply_rules(
        duplicates_df, create_labels_df(spark, [1, 1], [1, 1]), "stratum"
    )
    assert collect_sorted(verdicts_df, "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
    ]
    assert apply_rules(
        create_documents_df(spark, []), create_labels_df(spark, []), "stratum"
    ).isEmpty()


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 100), (40, 45)])
def test_clopper_pearson_bound_matches_binomial_cdf(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.05)
    failure_counts = range(failures + 1)
    probabilities = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in failure_counts
    )
    assert sum(probabilities) == pytest.approx(0.05)
    assert clopper_pearson_upper_bound(trials, trials, 0.05) == 1
