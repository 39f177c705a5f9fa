"""DuckDB SQL reference implementations of the queries with their default arguments.

The statements are used to test the Spark code. They are brute force and favour clarity over
scalability. Each input table is read from a view of the same name. Two macros keep them short:

* ``${name}`` expands to the subquery in ``shared/name.sql``; ``${name:rows}`` runs it on ``rows``.
* ``<<avg(@) AS @>>`` repeats an expression for every metric, replacing ``@`` with the metric name.

Parquet statistics exclude NaN, and DuckDB optimises away predicates based on those statistics.
Values that may be NaN are therefore cast to text and back before being used in a predicate.
"""

from __future__ import annotations

import re
from importlib.resources import files

from gridclim.schema import METRICS

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)(?::(\w+))?\}")
_PER_METRIC_PATTERN = re.compile(r"<<(.+?)>>", re.DOTALL)


def expand_macros(sql: str) -> str:
    """Expand the subquery and per-metric macros in a SQL string."""

    def expand_subquery(match: re.Match) -> str:
        body = (files(__name__) / "shared" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{expand_macros(body.replace('$rows', match[2] or ''))})"

    def expand_per_metric(match: re.Match) -> str:
        return ", ".join(match[1].replace("@", metric) for metric in METRICS)

    return _SUBQUERY_PATTERN.sub(
        expand_subquery, _PER_METRIC_PATTERN.sub(expand_per_metric, sql)
    )


def statements() -> dict[str, str]:
    """Return the fully expanded SQL statements, keyed by query name."""
    return {
        entry.name.removesuffix(".sql"): expand_macros(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(files(__name__).iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }
