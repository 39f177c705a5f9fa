"""Compare each query expressible in SQL with its brute-force reference statement."""

from functools import partial

import pytest

from gridclim import queries
from gridclim.queries.sql import statements
from gridclim.runtime import run_in_parallel
from gridclim.sources.landing import EmptySourceError
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = statements()
QUERIES_REQUIRING_ROWS = [
    "archive_decode",
    "bootstrap_from_archive",
    "bootstrap_from_file",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(
    spark, medium_data, odd_data, random_data, empty_data, name
):
    query = queries.by_name()[name]
    data_dirs = [medium_data, odd_data, random_data] + (
        [] if name in QUERIES_REQUIRING_ROWS else [empty_data]
    )

    def run_query(data_dir):
        return query(spark, data_dir).toArrow()

    results = run_in_parallel(
        spark, *(partial(run_query, data_dir) for data_dir in data_dirs)
    )
    for data_dir, result in zip(data_dirs, results):
        print(f"comparing on {data_dir}")
        assert_same_rows(result, run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", [*QUERIES_REQUIRING_ROWS, "file_to_forecast"])
def test_load_raises_on_empty_source(spark, empty_data, name):
    with pytest.raises(EmptySourceError):
        queries.by_name()[name](spark, empty_data)
