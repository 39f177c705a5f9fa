"""Mitigate join skew by salting hot keys.

Both sides get a ``salt`` column as an extra join key. On the skewed side, each row with a hot key
is assigned one of that key's salts. On the other side, the key's rows are replicated once per
salt. All other keys get salt 0. Unlike adaptive query execution (AQE), this works regardless of
where the join appears in the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gridclim.frames import broadcast_if_small, fits_broadcast
from gridclim.runtime import checkpoint_with_count

ROWS_PER_SALT = 100_000


@dataclass(frozen=True)
class HotKeySalts:
    """Salts for a skewed join. ``hot`` holds ``n_salts`` per hot key, or None if there are none."""

    keys: list[str]
    hot: DataFrame | None = None

    @classmethod
    def for_counts(
        cls, counts: DataFrame, keys: list[str], rows_per_salt: int
    ) -> HotKeySalts:
        """Allocate salts to the keys whose row ``count`` exceeds ``rows_per_salt``."""
        n_salts = ceil(col("count") / rows_per_salt).alias("n_salts")
        hot_keys = counts.filter(col("count") > rows_per_salt).select(*keys, n_salts)
        hot_keys, n_hot_keys = checkpoint_with_count(hot_keys)
        return cls(
            keys, broadcast_if_small(hot_keys, n_hot_keys) if n_hot_keys else None
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts by hashing all columns."""
        return self._with_salt(rows, pmod(xxhash64(*rows.columns), _n_salts()))

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(rows, explode(sequence(lit(0), _n_salts() - 1)))

    def left_join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Perform a salted left join to a lookup table with one row per key."""
        joined = self.scatter(rows).join(
            self.repeat(lookup), [*self.keys, "salt"], "left"
        )
        return joined.drop("salt")

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return rows.withColumn("salt", lit(0))
        return (
            rows.join(self.hot, self.keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )


def join_lookup(rows: DataFrame, lookup: DataFrame, n_keys: int, key: str) -> DataFrame:
    """Left join to a lookup table, broadcasting it if small and salting hot keys otherwise.

    ``lookup`` should come from ``checkpoint_with_count`` and have one narrow row per key, with
    that key's row count in ``count``.
    """
    lookup_values = lookup.drop("count")
    if fits_broadcast(n_keys):
        return rows.join(broadcast(lookup_values), key, "left")
    return HotKeySalts.for_counts(lookup, [key], ROWS_PER_SALT).left_join(
        rows, lookup_values
    )


def _n_salts() -> Column:
    return coalesce("n_salts", lit(1))
