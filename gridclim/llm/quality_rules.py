"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

One third of the labelled texts is used to propose increasingly strict candidate cutoffs. The rest
are held out for calibration: in each stratum, candidates are accepted in order while an exact
binomial test shows that the false rejection rate is within the limit. Fixed-sequence testing needs
no multiple-testing correction across candidates; a Bonferroni correction is applied across strata.
See Angelopoulos et al., "Learn then Test" (2021).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    get,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from gridclim.llm.arrays import segment_sums
from gridclim.llm.labels import clean_labels
from gridclim.llm.tasks import map_text
from gridclim.llm.words import Words, find_repeated_windows, to_utf8_bytes
from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint, checkpoint_with_count

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule is (numerator, denominator) and rejects documents whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# Cutoffs are multiples of 1 / _STEPS, so they are exact as doubles. A cutoff of 1 rejects nothing.
_STEPS = 256

# For each strictness level, how many bad documents a rule must reject per good one it rejects.
_REJECTION_PENALTIES = (300, 100, 30, 10, 5, 3, 2)

_CALIBRATION_SCHEMA = (
    "stratum long, cutoffs array<double>, n_held_out long, risk_bound double"
)


@dataclass(frozen=True)
class RiskLimit:
    """The maximum ``false_rejection`` rate in any stratum, guaranteed with ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for the full text, all 0 if it is null or empty.

    Words are split on ASCII whitespace, and blank lines are ignored. Repeated words are those in
    an 8-gram that occurs more than once in the text, compared by 64-bit hash.
    """
    return map_text(
        text,
        _compute_text_counts,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>",
    )


def apply_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str,
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Evaluate the base rules and the calibrated rules on each document.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``failed_rule`` and
    ``risk_bound`` for each input row.

    The fixed base rules reject texts with under 20 words (including null and empty texts) or over
    30% repeated words. The rest are checked against the cutoffs for their ``stratum`` column value,
    calibrated on ``labels`` (``doc_id``, ``label``; 1 is good). The guarantee covers distinct good
    texts that pass the base rules; ``risk_bound`` bounds the stratum's false rejection rate.

    Null is its own stratum. A stratum with too few labels to calibrate has no cutoffs and a null
    bound. A ratio equal to its cutoff passes. Duplicate rows are preserved and texts are not
    truncated. Other columns are ignored, and empty input gives empty output.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = checkpoint(
        documents.select(
            "doc_id",
            xxhash64(stratum, isnull(stratum)).alias("stratum"),
            xxhash64("text").alias("text_hash"),
            text_counts("text").alias("counts"),
        )
        .select("doc_id", "stratum", "text_hash", "counts.*")
        .withColumn("base_failed", base_failed)
    )
    labelled = doc_stats.where(~col("base_failed")).join(clean_labels(labels), "doc_id")
    cutoffs = calibrate_cutoffs(checkpoint(labelled.drop("doc_id").distinct()), limit)
    strata = cutoffs.join(doc_stats.groupBy("stratum").count(), "stratum", "right")

    violations = [
        when(_rule_ratio(rule) > get("cutoffs", i), rule)
        for i, rule in enumerate(RULES)
    ]
    failed_rule = coalesce(when(col("base_failed"), "base"), *violations)
    return join_lookup(doc_stats, *checkpoint_with_count(strata), "stratum").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("failed_rule"),
        "risk_bound",
    )


def calibrate_cutoffs(labelled: DataFrame, limit: RiskLimit) -> DataFrame:
    """Return each stratum's strictest ``cutoffs`` that meet ``limit``, if any, in ``RULES`` order.

    ``labelled`` has one row per distinct text: ``stratum``, ``text_hash``, ``label`` and
    ``COUNT_COLUMNS``. Only histograms are collected to the driver.
    """
    in_proposal_split = pmod("text_hash", lit(3)) == 0
    candidates = _propose_cutoffs(labelled.where(in_proposal_split))
    # Candidates are increasingly strict, so a text that passes n levels passes exactly the first n.
    n_levels_passed = sum(
        least(
            *(_rule_ratio(rule) <= cutoff for rule, cutoff in zip(RULES, cutoffs))
        ).cast("int")
        for cutoffs in candidates
    )
    held_out = labelled.where(~in_proposal_split & (col("label") == 1))
    histogram = checkpoint(
        held_out.groupBy("stratum", n_levels_passed.alias("rungs_kept")).count()
    )
    alpha = (1 - limit.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(counts: pd.DataFrame) -> pd.DataFrame:
        n_good, accepted = int(counts["count"].sum()), []
        for level, cutoffs in enumerate(candidates):
            n_rejected = int(counts["count"][counts["rungs_kept"] <= level].sum())
            bound = clopper_pearson_upper_bound(n_rejected, n_good, alpha)
            if bound > limit.false_rejection:
                break
            accepted = [(counts["stratum"].iloc[0], cutoffs, n_good, bound)]
        return pd.DataFrame(
            accepted, columns=["stratum", "cutoffs", "n_held_out", "risk_bound"]
        )

    return histogram.groupBy("stratum").applyInPandas(
        calibrate_stratum, _CALIBRATION_SCHEMA
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    k = np.arange(failures + 1)
    log_binom_coeffs = np.cumsum(np.r_[0, np.log((trials - k[:-1]) / k[1:])])
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _propose_cutoffs(labelled: DataFrame) -> list[list[float]]:
    """Return each rule's highest-gain cutoff for each penalty, taking the middle one on ties."""
    bins = array(*(ceil(_rule_ratio(rule) * _STEPS) for rule in RULES))
    histogram = (
        labelled.select("label", posexplode(bins))
        .groupBy("label", "pos", "col")
        .count()
    )
    counts = np.zeros((2, len(RULES), _STEPS + 1))
    for label, rule_idx, bin_idx, count in histogram.collect():
        counts[label, rule_idx, bin_idx] = count
    bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
        axis=2
    )

    def select_best_cutoff(gains: np.ndarray) -> float:
        ties = np.flatnonzero(gains == gains.max())
        return ties[len(ties) // 2] / _STEPS if gains.max() > 0 else 1.0

    # Add a pseudocount of 0.5 false rejections so that a few outliers cannot activate a rule.
    candidates = [
        list(map(select_best_cutoff, bad_rejected - penalty * (good_rejected + 0.5)))
        for penalty in _REJECTION_PENALTIES
    ]
    return np.minimum.accumulate(candidates).tolist()


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return try_divide(expr(numerator), col(denominator))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.as_written(texts)
    utf8_texts = to_utf8_bytes(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in utf8_texts
    ]
    counts = [
        words.counts,
        segment_sums(words.ends - words.starts, words.bounds) - continuation_bytes,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        segment_sums(_in_repeated_window(words), words.bounds),
        [len(lines) for lines in lines_per_text],
    ]
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()) for count in counts], COUNT_COLUMNS
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    is_repeated = np.zeros(len(words.starts), bool)
    window_starts = find_repeated_windows(words.hashes(), words.owners(), REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        is_repeated[window_starts + offset] = True
    return is_repeated
