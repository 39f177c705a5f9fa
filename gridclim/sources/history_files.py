"""Load daily history from CSV, strictly validating each line without failing on malformed ones."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    from_csv,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    when,
)

from gridclim.frames import first_per_key, with_column_once
from gridclim.functions.columns import first_failed_check
from gridclim.functions.dates import DATE_PATTERN
from gridclim.functions.geo import has_finite_coordinates
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import (
    CELL_KEY,
    DAILY_COLUMNS,
    HISTORY_LINES,
    LOCATION_KEY,
    METRICS,
)

HEADER = list(DAILY_COLUMNS)
BAD_STATUSES = ["bad_shape", "bad_key", "bad_value"]

_LINE_SCHEMA = ", ".join(
    ["date string", *(f"{name} double" for name in LOCATION_KEY + METRICS)]
)


def _maybe_quoted(pattern: str) -> str:
    return f'(?:"(?:{pattern})"|{pattern})'


# Spark's CSV parser accepts "1d", "0x1p3" and " 47" as numbers, so validate with regexes first.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_KEY_FIELDS_PATTERN = (
    rf"\A{_maybe_quoted(DATE_PATTERN)}(?:,{_maybe_quoted(_NUMBER_PATTERN)}){{2}}(?=,)"
)
_WELL_FORMED_LINE_PATTERN = rf"{_KEY_FIELDS_PATTERN}(?:,{_maybe_quoted(f'{_NUMBER_PATTERN}|NaN|')}){{{len(METRICS)}}}\z"
_HEADER_LINE_PATTERN = rf"\A{','.join(map(_maybe_quoted, HEADER))}\z"
# A quoted field may contain commas and escaped (doubled) quotes.
_ANY_FIELD_PATTERN = r'(?>"(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'
_FIELD_COUNT_PATTERN = (
    rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN}){{{len(HEADER) - 1}}}\z"
)

_LINE_POSITION_BITS = 40
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, assigning a ``line_id`` ordered by file name and position in the file.

    Large files are read in splits. A split never has more lines than bytes, so its byte offset plus
    the line's index within it preserves the order without counting the preceding lines.
    """
    text_df = spark.read.text(path)
    file_names = pa.array(sorted(text_df.inputFiles()), pa.string())
    file_numbers = pa.array(range(len(file_names)), pa.int64())
    files = spark.createDataFrame(
        pa.table({"file_name": file_names, "file_no": file_numbers})
    )
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    lines = text_df.select(
        input_file_name().alias("file_name"),
        (input_file_block_start() + row_in_partition).alias("place"),
        col("value").alias("line_text"),
    )
    line_id = shiftleft("file_no", _LINE_POSITION_BITS) + col("place")
    return lines.join(files, "file_name").select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def _parse_error() -> Column:
    text = col("line_text")
    well_formed = col("well_formed")
    values = array(*(f"fields.{metric}" for metric in METRICS))
    has_overflow = arrays_overlap(values, lit([math.inf, -math.inf])).eqNullSafe(True)
    return first_failed_check(
        blank=text != "",
        header=well_formed | ~text.rlike(_HEADER_LINE_PATTERN),
        bad_shape=well_formed | text.rlike(_FIELD_COUNT_PATTERN),
        bad_key=col("fields.date").try_cast("date").isNotNull()
        & has_finite_coordinates("fields.latitude", "fields.longitude"),
        bad_value=well_formed & ~has_overflow,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into daily columns; return other lines with a ``fault`` and their raw text.

    ``fault`` is the first match among 'blank', 'header', 'bad_shape' (wrong number of fields),
    'bad_key' (invalid date or non-numeric coordinate) and 'bad_value' (a metric that is not
    numeric, empty or NaN).
    """
    text = col("line_text")
    # For malformed lines, parse only the key to distinguish a bad key from a bad value.
    parseable_text = when(col("well_formed"), text).otherwise(
        regexp_extract(text, _KEY_FIELDS_PATTERN, 0)
    )
    parsed = with_column_once(
        lines, "well_formed", text.rlike(_WELL_FORMED_LINE_PATTERN)
    )
    parsed = with_column_once(parsed, "fields", from_csv(parseable_text, _LINE_SCHEMA))
    parsed = with_column_once(parsed, "fault", _parse_error())

    is_valid = isnull("fault")
    masked_columns = {
        "line_text": when(~is_valid, text),
        "fields": when(is_valid, col("fields")),
    }
    return nan_to_null(
        parsed.withColumns(masked_columns)
        .select(*HISTORY_LINES.columns, "fault", "fields.*")
        .withColumn("date", col("date").try_cast("date"))
    )


def deduplicate_valid_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid lines by location and date, keeping the first occurrence."""
    valid_lines = parsed.filter(isnull("fault")).select("line_id", *HEADER)
    return first_per_key(valid_lines, CELL_KEY, ["line_id"]).drop("line_id")


def get_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their ``status``, excluding headers and blank lines."""
    bad_lines = parsed.filter(col("fault").isin(BAD_STATUSES))
    return bad_lines.select(*HISTORY_LINES.columns, col("fault").alias("status"))


def assign_line_status(parsed: DataFrame) -> DataFrame:
    """Return every line with its load status and, if valid, its parsed values.

    ``status`` is the line's fault, 'repeat' if an earlier valid line has the same key, or 'loaded'.
    """
    # Join on line_id rather than the cell key to avoid skew from heavily duplicated keys.
    first_occurrences = (
        parsed.filter(isnull("fault"))
        .groupBy(*CELL_KEY)
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", lit("loaded").alias("outcome"))
    )
    status = coalesce("fault", "outcome", lit("repeat")).alias("status")
    return parsed.join(first_occurrences, "line_id", "left").select(
        "line_id", status, *HEADER
    )
