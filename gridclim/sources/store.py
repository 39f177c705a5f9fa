"""A directory of Parquet tables with atomic, multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, and a failed append can leave
partial output. Here every write goes to a new directory instead. A small JSON commit file then
lists the directories that make up each table, and readers use the latest commit:

    <root>/_commits/0000000007.json
    <root>/daily_history/version=7/write=w5f0c.../year=2021/month_band=20210109/part-....parquet

As a result, a failed job's writes are never visible, several tables can be updated in one
transaction, and no file is ever modified or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    unix_date,
    year,
)

from gridclim.frames import anti_join, broadcast_if_small, fits_broadcast, union_all
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import (
    BY_MONTH_AND_BAND,
    CELL_KEY,
    LOCATION_KEY,
    Table,
    partitions_for_periods,
    to_year_month,
)
from gridclim.sources.files import HadoopFolder

logger = logging.getLogger(__name__)

_FILE_SORT_ORDER = [*LOCATION_KEY, "date", "week"]


class MissingTableError(LookupError):
    """The table does not exist in the store."""


class ConstraintError(ValueError):
    """Rows violate a table's constraints. The transaction that wrote them is not committed."""


class LayoutError(RuntimeError):
    """A table uses a different partition layout. Migrate it with ``Transaction.repack``."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. No changes were applied, so the job is safe to retry."""


@dataclass(frozen=True)
class TableManifest:
    """The metadata that a commit records for one table.

    Attributes:
        schema: the schema as DDL, so that other tools can read the table even when it is empty.
        folders: data directories written by the store, relative to the table's directory.
        attached: external Parquet files that the table was initialised from.
        superseded: partitions whose rows in the attached files are ignored on read.
        last_idx: the highest ``idx`` assigned; None until the attached files have been scanned.
    """

    schema: str
    folders: list[str] = field(default_factory=list)
    attached: str | None = None
    superseded: list[int] = field(default_factory=list)
    last_idx: int | None = 0


def partition_expr(table: Table) -> Column:
    return expr(table.partitioning.expression) if table.partitioning else lit(0)


def _in_partitions(table: Table, partitions: Collection[int]) -> Column:
    if isinstance(partitions, range):
        return partition_expr(table).between(partitions.start, partitions.stop - 1)
    return partition_expr(table).isin(list(partitions))


def _matches_layout(table: Table, folder: str) -> bool:
    return not table.partitioning or f"/{table.partitioning.column}=" in folder


def _is_superseded(table: Table, manifest: TableManifest) -> Column:
    if all(_matches_layout(table, folder) for folder in manifest.folders):
        return _in_partitions(table, manifest.superseded)
    # The legacy layout was partitioned by year.
    return expr(table.partitioning.year).isin(manifest.superseded)


def _parse_partition_value(table: Table, folder: str) -> int:
    if not _matches_layout(table, folder):
        raise LayoutError(
            f"{table.name}/{folder} is divided in an older way; repack the store"
        )
    return int(folder.rpartition("=")[2]) if table.partitioning else 0


class Snapshot:
    """A view of a store's tables as of one commit, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, TableManifest],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables

    def exists(self, table: Table) -> bool:
        return table.name in self.tables

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is not empty. Reads at most one row."""
        return self.exists(table) and not self.read(table).isEmpty()

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        *,
        mark_written: bool = False,
        with_year: bool = False,
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions.

        Args:
            mark_written: add a ``written`` column that is false for rows from attached files.
            with_year: add a ``year`` column to a month-partitioned table, for partition pruning.
        """
        if not self.exists(table):
            raise MissingTableError(f"no table {table.name} in {self.root}")
        manifest, sources = self.tables[table.name], []
        with_year = with_year and table.partitioning == BY_MONTH_AND_BAND
        base_path = f"{self.root}/{table.name}"
        paths = [
            f"{base_path}/{folder}"
            for folder in manifest.folders
            if partitions is None or _parse_partition_value(table, folder) in partitions
        ]
        if paths:
            df = (
                self.spark.read.schema(table.ddl)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            sources.append(
                (df.select(*table.columns, *(["year"] if with_year else [])), True)
            )
        if manifest.attached:
            df = self.spark.read.schema(table.ddl).parquet(manifest.attached)
            if manifest.superseded:
                df = df.filter(~_is_superseded(table, manifest))
            if partitions is not None:
                df = df.filter(_in_partitions(table, partitions))
            sources.append(
                (df.withColumn("year", year("date")) if with_year else df, False)
            )
        return union_all(
            df.withColumn("written", lit(is_written)) if mark_written else df
            for df, is_written in sources or [(table.empty(self.spark), False)]
        )

    def read_days(self, table: Table, start: date, end: date) -> DataFrame:
        """Read a daily table from start to end inclusive, pruning other months' partitions."""
        is_monthly = table.partitioning == BY_MONTH_AND_BAND
        partitions = (
            partitions_for_periods(to_year_month(start), to_year_month(end))
            if is_monthly
            else None
        )
        return self.read(table, partitions).filter(F.col("date").between(start, end))

    def read_around(self, table: Table, cells: DataFrame) -> DataFrame:
        """Read a subset of a daily table that includes every row matching the given cell keys.

        Only the cells' partitions and date range are scanned. A small set of keys is broadcast
        for a semi join, so that joining a small batch does not shuffle the table.
        """
        epoch_day = unix_date("date")
        n_cells, min_day, max_day, partitions = cells.agg(
            count("*"),
            F.min(epoch_day),
            F.max(epoch_day),
            collect_set(partition_expr(table)),
        ).first()
        min_date, max_date = (
            date_from_unix_date(lit(day)) for day in (min_day, max_day)
        )
        df = self.read(table, partitions).filter(
            F.col("date").between(min_date, max_date)
        )
        if fits_broadcast(n_cells):
            return df.join(broadcast(cells.select(*CELL_KEY)), CELL_KEY, "left_semi")
        return df


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to others on commit.

    Different tables may be written from different threads.

    Attributes:
        before: the committed snapshot that the transaction started from.
    """

    def __init__(self, before: Snapshot):
        super().__init__(
            before.spark, before.root, before.version + 1, dict(before.tables)
        )
        self.before = before

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        for table in tables:
            self.tables.setdefault(table.name, TableManifest(table.ddl))

    def clear(self, *tables: Table) -> None:
        """Truncate the tables, creating any that do not exist."""
        for table in tables:
            self.tables[table.name] = TableManifest(table.ddl)

    def attach(self, table: Table, path: str) -> None:
        """Initialise a table from existing Parquet files without copying or modifying them."""
        uri = HadoopFolder(self.spark, path).uri
        self.tables[table.name] = TableManifest(table.ddl, attached=uri, last_idx=None)

    def replace(
        self, table: Table, rows: DataFrame, *, keep_if_empty: bool = False
    ) -> int:
        """Overwrite the table and return the number of rows written."""
        manifest, n_rows = self._write(table, rows, TableManifest(table.ddl))
        if n_rows or not keep_if_empty:
            self.tables[table.name] = manifest
        return n_rows

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number of rows written."""
        self.create(table)
        base_manifest = replace(self.tables[table.name], last_idx=self.last_idx(table))
        manifest, n_rows = self._write(table, rows, base_manifest)
        if n_rows:
            self.tables[table.name] = manifest
        return n_rows

    def append_new(self, table: Table, rows: DataFrame, keys: list[str]) -> int:
        """Append idempotently: deduplicate rows by key and skip keys already in the table."""
        self.create(table)
        return self.append(
            table, anti_join(rows.dropDuplicates(keys), self.read(table), keys)
        )

    def replace_partitions(
        self, table: Table, partitions: Collection[int], rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``. Other partitions are not rewritten."""
        old_manifest = self.tables[table.name]
        base_manifest = TableManifest(
            table.ddl,
            [
                name
                for name in old_manifest.folders
                if _parse_partition_value(table, name) not in partitions
            ],
            old_manifest.attached,
            (
                sorted({*old_manifest.superseded, *partitions})
                if old_manifest.attached
                else []
            ),
            self.last_idx(table),
        )
        self.tables[table.name], _ = self._write(table, rows, base_manifest)

    def upsert(self, table: Table, rows: DataFrame, keys: list[str]) -> None:
        """Insert rows, replacing all existing rows that have a matching key.

        Only the partitions of the input rows are rewritten, so the keys must determine the
        partition. The input is evaluated three times; checkpoint it if it is expensive to compute.
        """
        self.create(table)
        n_rows, partitions = rows.agg(
            count("*"), collect_set(partition_expr(table))
        ).first()
        self.replace_keys(
            table, partitions, broadcast_if_small(rows.select(*keys), n_rows), rows
        )

    def replace_keys(
        self,
        table: Table,
        partitions: Collection[int],
        keys_df: DataFrame,
        rows: DataFrame,
    ) -> None:
        """Rewrite the given partitions, replacing all rows that match ``keys_df`` with ``rows``."""
        if partitions:
            unmatched = self.read(table, partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self.replace_partitions(table, partitions, union_all([unmatched, rows]))

    def repack(self, table: Table) -> None:
        """Compact partitions fragmented by repeated appends, without changing their data.

        A table with a different partition layout is rewritten in full.
        """
        folders = self.tables[table.name].folders
        if not all(_matches_layout(table, folder) for folder in folders):
            self.replace(table, self.read(table))
            return
        write_counts = Counter(
            _parse_partition_value(table, folder) for folder in folders
        )
        if fragmented := [partition for partition, n in write_counts.items() if n > 1]:
            self.replace_partitions(table, fragmented, self.read(table, fragmented))

    def last_idx(self, table: Table) -> int:
        """Return an upper bound on the table's stored ``idx`` values."""
        max_idx = self.tables[table.name].last_idx
        if max_idx is None and "idx" in table.columns:
            max_idx = self.read(table).agg(F.max("idx")).first()[0]
        return max_idx or 0

    def _write(
        self, table: Table, rows: DataFrame, manifest: TableManifest
    ) -> tuple[TableManifest, int]:
        """Write rows to a new directory and return the updated manifest and the row count."""
        rows = _repartition_for_write(table, nan_to_null(table.conform(rows)))
        agg_exprs = [
            count(lit(1)).alias("n_rows"),
            count_if(expr(table.constraint)).alias("n_admitted"),
        ]
        if "idx" in table.columns:
            new_idx = monotonically_increasing_id() + (manifest.last_idx + 1)
            rows = rows.withColumn("idx", coalesce("idx", new_idx))
            agg_exprs.append(
                greatest(F.max("idx"), lit(manifest.last_idx)).alias("last_idx")
            )

        folder = f"version={self.version}/write=w{uuid.uuid4().hex}"
        output_path = f"{self.root}/{table.name}/{folder}"
        partition_cols = list(table.partitioning.levels) if table.partitioning else []
        observation = Observation()
        rows.observe(observation, *agg_exprs).write.parquet(
            output_path, partitionBy=partition_cols
        )
        stats = observation.get
        if n_invalid := stats["n_rows"] - stats["n_admitted"]:
            raise ConstraintError(
                f"{n_invalid} rows for {table.name} break: {table.constraint}"
            )

        if partition_cols:
            names = HadoopFolder(self.spark, output_path).names(
                "/".join(f"{col}=*" for col in partition_cols)
            )
            new_folders = [f"{folder}/{name}" for name in names]
        else:
            new_folders = [folder] if stats["n_rows"] else []
        last_idx = stats.get("last_idx", manifest.last_idx)
        return (
            replace(
                manifest, folders=manifest.folders + new_folders, last_idx=last_idx
            ),
            stats["n_rows"],
        )


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows to write few files per partition. Large partitions span many tasks."""
    if not table.partitioning:
        return rows
    partition_cols = table.partitioning.levels
    return (
        rows.withColumns(
            {name: expr(expression) for name, expression in partition_cols.items()}
        )
        .hint("rebalance", table.partitioning.column)
        .sortWithinPartitions(
            *partition_cols,
            *(name for name in _FILE_SORT_ORDER if name in table.columns),
        )
    )


class Store:
    """The tables under one root directory, on any file system that Spark supports.

    Commits use optimistic concurrency control: of two concurrent writers, the second to commit
    fails. This requires a rename that fails if the destination exists, as on HDFS; on other file
    systems, run one writer per store at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root).uri
        self._commits = HadoopFolder(spark, f"{self.root}/_commits")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        latest_commit = self._commits.last_name("*.json")
        if latest_commit is None:
            return Snapshot(self.spark, self.root, 0, {})
        commit_data = json.loads(self._commits.read_text(latest_commit))
        tables = {
            name: TableManifest(**manifest) for name, manifest in commit_data.items()
        }
        return Snapshot(
            self.spark, self.root, int(latest_commit.removesuffix(".json")), tables
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits atomically unless the ``with`` block raises."""
        txn = Transaction(self.snapshot())
        yield txn
        old_manifests = txn.before.tables
        changed_tables = [
            name
            for name, manifest in txn.tables.items()
            if manifest != old_manifests.get(name)
        ]
        if not changed_tables:
            return
        commit_data = {
            name: asdict(manifest) for name, manifest in sorted(txn.tables.items())
        }
        if not self._commits.publish(
            f"{txn.version:010d}.json", json.dumps(commit_data, indent=1)
        ):
            raise ConcurrentWriteError(
                f"version {txn.version} of {self.root} already exists"
            )
        logger.info(
            "committed version %d of %s: %s",
            txn.version,
            self.root,
            ", ".join(changed_tables),
        )

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest commit does not reference.

        The store never deletes them. They are safe to delete while no job is reading or writing.
        """
        referenced = {
            "/".join([name, *folder.split("/")[:2]])
            for name, manifest in self.snapshot().tables.items()
            for folder in manifest.folders
        }
        all_folders = HadoopFolder(self.spark, self.root).names("*/version=*/write=*")
        return [f"{self.root}/{name}" for name in all_folders if name not in referenced]
