"""Sets of days encoded as bitmasks, so ``bit_or`` can partially aggregate them before a shuffle.

Day indices are zero-based. Word ``w`` holds days ``61 w`` to ``61 w + 60``: six words cover a
leap year, and no mask uses the sign bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    bitwise_not,
    call_function,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from gridclim.functions.columns import div

DAYS_PER_WORD = 61
WORDS_PER_YEAR = 6


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def day_word_index(day_idx: Column) -> Column:
    return div(day_idx, DAYS_PER_WORD).cast("int")


def day_mask(day_idx: Column) -> Column:
    """Return the bitmask for a single day within its word."""
    return _bit(day_idx % DAYS_PER_WORD)


def day_range_mask(
    first_idx: Column, last_idx: Column, word_idx: Column | int
) -> Column:
    """Return the bitmask for the part of an inclusive day range that falls within the given word."""

    def clamped_position(day_idx: Column) -> Column:
        return least(
            greatest(day_idx - word_idx * DAYS_PER_WORD, lit(0)), lit(DAYS_PER_WORD)
        )

    return _bit(clamped_position(last_idx + 1)) - _bit(clamped_position(first_idx))


def clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    """Return ``mask`` with the bits in ``bits_to_clear`` unset."""
    return mask.bitwiseAND(bitwise_not(bits_to_clear))


def first_day_in_mask(mask: Column, word_idx: Column | int) -> Column:
    """Return the index of the earliest day in a word's mask, or null if the mask is empty."""
    trailing_zeros = bit_count(clear_bits(mask - 1, mask))
    return when(mask != 0, trailing_zeros + word_idx * DAYS_PER_WORD)


def mask_to_day_ranges(mask: Column, word_idx: Column) -> Column:
    """Decode a non-empty mask into contiguous day ranges with fields ``first_no`` and ``last_no``."""
    starts = clear_bits(mask, shiftleft(mask, 1))
    ends = clear_bits(mask, shiftright(mask, 1))

    def get_nth_day(boundary_mask: Column, n: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), n),
            boundary_mask,
            lambda acc, _: acc.bitwiseAND(acc - 1),
            lambda acc: first_day_in_mask(acc, word_idx),
        )

    return transform(
        sequence(lit(0), bit_count(starts) - 1),
        lambda n: struct(
            get_nth_day(starts, n).alias("first_no"),
            get_nth_day(ends, n).alias("last_no"),
        ),
    )
