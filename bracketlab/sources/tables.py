"""Keyed catalog tables with validated, all-or-nothing replacement.

A write first materialises the new rows into a uniquely named staging table,
validates the declared key there (non-null, unique) with one aggregate, and only
then swaps the staging table in place of the old one: the old table is renamed to a
backup, the new one takes its name, and the backup is dropped. A failed validation
drops the staging table and leaves the existing table untouched. After a stop in
the middle of a swap, opening the store puts the backup back. ``replace_tables`` does this for several tables at once:
every table is staged and validated before any is swapped.

The key and a free-text note are recorded as table properties. Tables are Parquet
by default; any format ``saveAsTable`` accepts can be chosen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.session import checkpoint_root

KEY_PROPERTY = "bracketlab.primary_key"
NOTE_PROPERTY = "bracketlab.note"
BACKUP_ENDING = "__backup"


class KeyViolation(ValueError):
    """A table's declared key is NULL or repeated."""


@dataclass
class TableWrite:
    """One table to replace: rows, optional key columns and a note."""

    name: str
    df: DataFrame
    key: list | None = None
    note: str = "init"
    partition_by: list | None = None


class TableStore:
    """Tables of one catalog database.

    ``location`` places the database's files; when unset and the database does not
    exist yet, it is created in a fresh folder below ``spark.checkpoint.dir`` (the
    shared folder of the cluster).
    """

    def __init__(self, spark: SparkSession, database: str = "bracketlab", location: str | None = None,
                 fmt: str = "parquet"):
        self.spark, self.database, self.fmt = spark, database, fmt
        if not spark.catalog.databaseExists(database):
            where = location or f"{checkpoint_root(spark)}/warehouse-{database}-{uuid.uuid4().hex[:8]}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
        self._restore()

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def properties(self, name: str) -> dict:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def key_of(self, name: str) -> list | None:
        """The key columns declared for a table, if it exists and has any."""
        key = self.properties(name).get(KEY_PROPERTY) if self.exists(name) else None
        return key.split(",") if key else None

    def _stage(self, w: TableWrite) -> str:
        staging = f"{w.name}__staging_{uuid.uuid4().hex[:10]}".lower()
        writer = w.df.write.format(self.fmt).mode("errorifexists")
        if w.partition_by:
            writer = writer.partitionBy(*w.partition_by)
        writer.saveAsTable(self.qualified(staging))
        return staging

    def _check(self, staging: str, key: list | None) -> tuple[int, int]:
        """(rows, key values that are NULL or repeated) of a staged table, in one job."""
        df = self.read(staging)
        if not key:
            return df.count(), 0
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), null_key.alias("null_key"))
        r = grouped.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                        F.count(F.when((F.col("n") > 1) | F.col("null_key"), 1)).alias("bad")).first()
        return int(r["rows"]), int(r["bad"])

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")
        if any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{new}")):
            # The catalog drops the partition list on rename; register it again from the folders.
            self.spark.sql(f"ALTER TABLE {self.qualified(new)} RECOVER PARTITIONS")

    def _restore(self) -> None:
        """Finish or undo swaps that were stopped half-way."""
        for table in self.spark.catalog.listTables(self.database):
            name, ending, _ = table.name.partition(BACKUP_ENDING)
            if ending and self.exists(name):
                self.drop(table.name)
            elif ending:
                self._rename(table.name, name)

    def _swap(self, staging: str, w: TableWrite) -> None:
        props = {NOTE_PROPERTY: w.note}
        if w.key:
            props[KEY_PROPERTY] = ",".join(w.key)
        assigns = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} SET TBLPROPERTIES ({assigns})")
        backup = w.name + BACKUP_ENDING
        if self.exists(w.name):
            self._rename(w.name, backup)
        self._rename(staging, w.name)
        self.drop(backup)

    def replace_tables(self, writes: list[TableWrite]) -> dict:
        """Stage and validate every table, then swap them all in; returns row counts.

        On a key violation nothing is swapped: the staged copies are dropped and
        :class:`KeyViolation` names the table. A write that names no key is held
        against the key of the table it replaces.
        """
        writes = [replace(w, key=w.key or self.key_of(w.name)) for w in writes]
        staged, counts = [], {}
        try:
            for w in writes:
                staging = self._stage(w)
                staged.append((staging, w))
                counts[w.name], bad = self._check(staging, w.key)
                if bad:
                    raise KeyViolation(f"table {w.name}: key {w.key} has NULL or repeated values")
        except Exception:
            for staging, _ in staged:
                self.drop(staging)
            raise
        for staging, w in staged:
            self._swap(staging, w)
        return counts

    def replace(self, df: DataFrame, name: str, key: list | None = None, note: str = "init",
                partition_by: list | None = None) -> int:
        """Replace one table whole (validated when ``key`` is given); returns its row count."""
        return self.replace_tables([TableWrite(name, df, key, note, partition_by)])[name]

    def replace_partitions(self, df: DataFrame, name: str, partition_col: str, key: list | None = None) -> int:
        """Replace only the partitions of ``name`` that ``df`` holds rows for.

        The rows are staged and validated first; then a dynamic-partition overwrite
        swaps each touched partition folder, leaving the others as they are. The key
        must determine the partition (so uniqueness per partition is uniqueness
        overall). Replaying the same rows is harmless.
        """
        w = TableWrite(name, df, key, partition_by=[partition_col])
        staging = self._stage(w)
        try:
            rows, bad = self._check(staging, key)
            if bad:
                raise KeyViolation(f"table {name}: key {key} has NULL or repeated values")
            conf = "spark.sql.sources.partitionOverwriteMode"
            previous = self.spark.conf.get(conf, None)
            self.spark.conf.set(conf, "dynamic")
            try:
                self.read(staging).write.insertInto(self.qualified(name), overwrite=True)
            finally:
                if previous is None:
                    self.spark.conf.unset(conf)
                else:
                    self.spark.conf.set(conf, previous)
        finally:
            self.drop(staging)
        return rows

    def counts_frame(self, counts: dict) -> DataFrame:
        """(table_name, row_count) rows for a dict of written tables."""
        return self.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
