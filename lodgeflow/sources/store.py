"""A folder of warehouse tables with a load log.

Every load writes to a new folder ``<table>/load=<time>-<id>``. The load log
``_load_log``, an append-only parquet table, records for each load which
folders make up the table from then on: those of an append include all earlier
ones, and those of an upsert replace only the partitions that it wrote. So

* a load that dies before its log row changes nothing, and a restart reads
  consistent inputs;
* an untouched partition keeps its files, however often the table is loaded;
* every version stays readable, unless :meth:`TableStore.remove_old_versions`
  removes those of one table.

The store needs a single writer and strictly increasing run clocks.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodgeflow.session import few_rows

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("step", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("schema_json", T.StringType()),
        T.StructField("metrics_json", T.StringType()),
    ]
)


#: Keys are hashes in hexadecimal, which this codec halves and Spark's default one leaves as they are.
CODEC = "zstd"


@dataclass(frozen=True)
class Load:
    """One row of the load log: a table's version, or a step marker without a table."""

    run_at: dt.datetime
    table_name: str | None = None
    folders: tuple[str, ...] = ()
    schema_json: str | None = None
    metrics: dict = field(default_factory=dict)
    step: str = ""

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    def measured(self, **metrics) -> Load:
        return replace(self, metrics={**self.metrics, **metrics})


class TableStore:
    """Versioned parquet tables below ``root`` plus their load log."""

    def __init__(self, spark: SparkSession, root: str, log_name: str = "_load_log"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/{log_name}"
        self.entries: list[Load] = self._read_log()
        self.staged: list[Load] = []
        self.made: set[tuple[str, str]] = set()  # (table, folder) that this object wrote

    # -- log -----------------------------------------------------------------
    def _read_log(self) -> list[Load]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        except AnalysisException:
            return []
        return [
            Load(
                r.run_at.astimezone(dt.timezone.utc),
                r.table_name,
                tuple(r.folders),
                r.schema_json,
                json.loads(r.metrics_json),
                r.step,
            )
            for r in sorted(rows, key=lambda r: r.seq)
        ]

    def stage(self, load: Load, step: str) -> None:
        """Make a written version visible to this process's reads; commit logs it."""
        self.staged.append(replace(load, step=step))

    def mark(self, run_at: dt.datetime, step: str, metrics: dict | None = None) -> None:
        """A step marker (with metrics) to log at the next commit."""
        self.stage(Load(run_at, metrics=dict(metrics or {})), step)

    def commit(self) -> None:
        """Log everything staged in one append to the load log."""
        if self.staged:
            self._write_log(self.log_path, self.staged, len(self.entries))
        self.entries += self.staged
        self.staged = []

    def _write_log(self, path: str, loads: list[Load], first: int) -> None:
        rows = [
            (seq, x.run_at, x.step, x.table_name, list(x.folders), x.schema_json, json.dumps(x.metrics, default=str))
            for seq, x in enumerate(loads, first)
        ]
        few_rows(self.spark, rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    def current(self, table_name: str) -> Load | None:
        return next((x for x in reversed([*self.entries, *self.staged]) if x.table_name == table_name), None)

    def history(self, table_name: str) -> list[Load]:
        return [x for x in self.entries if x.table_name == table_name]

    def runs(self) -> list[dt.datetime]:
        return list(dict.fromkeys(x.run_at for x in self.entries))

    def steps_of(self, run_at: dt.datetime) -> list[str]:
        return [x.step for x in self.entries if x.run_at == run_at]

    def fork(self, upto: dt.datetime) -> TableStore:
        """A store with a log of its own that goes on from this one's state after the run ``upto``."""
        log_name = f"_load_log-{uuid.uuid4().hex[:8]}"
        self._write_log(f"{self.root}/{log_name}", [x for x in self.entries if x.run_at <= upto], 0)
        return TableStore(self.spark, self.root, log_name)

    # -- tables --------------------------------------------------------------
    def has(self, table_name: str) -> bool:
        return self.current(table_name) is not None

    def read(self, table_name: str) -> DataFrame | None:
        """The current version of a table, or ``None`` if there is none."""
        load = self.current(table_name)
        return None if load is None else self.read_version(load)

    def read_version(self, load: Load) -> DataFrame:
        if not load.folders:
            return self.spark.createDataFrame([], load.schema)
        base = f"{self.root}/{load.table_name}"
        rows = self.spark.read.schema(load.schema).option("basePath", base)
        return rows.parquet(*(f"{base}/{folder}" for folder in load.folders)).select(*load.schema.fieldNames())

    def _new_folder(self, table_name: str, run_at: dt.datetime) -> str:
        folder = f"load={run_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.made.add((table_name, folder))
        return folder

    def write(
        self,
        df: DataFrame,
        table_name: str,
        run_at: dt.datetime,
        partition_by: tuple[str, ...] = (),
        clustered: bool = False,
    ) -> Load:
        """Write ``df`` as the whole table; it is current once staged.

        Rows are shuffled by partition first, unless they are ``clustered`` so already.
        """
        folder = self._new_folder(table_name, run_at)
        path = f"{self.root}/{table_name}/{folder}"
        writer = (df.hint("rebalance", *partition_by) if partition_by and not clustered else df).write
        writer.partitionBy(*partition_by).parquet(path, compression=CODEC)
        folders = {folder}
        if partition_by:
            files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
            folders = {folder + unquote(file).rpartition("/")[0].rpartition(folder)[2] for file in files}
        return Load(run_at, table_name, tuple(sorted(folders)), df.schema.json())

    def write_partitions(
        self,
        df: DataFrame,
        table_name: str,
        run_at: dt.datetime,
        partition_by: tuple[str, ...],
        clustered: bool = False,
    ) -> Load:
        """Write ``df`` in place of the partitions that it has rows in; all others keep their files."""
        load, before = self.write(df, table_name, run_at, partition_by, clustered), self.current(table_name)
        written = {folder.partition("/")[2] for folder in load.folders}
        kept = [folder for folder in before.folders if folder.partition("/")[2] not in written] if before else []
        return replace(load, folders=(*kept, *load.folders))

    def append(self, df: DataFrame, table_name: str, run_at: dt.datetime, partition_by: tuple[str, ...]) -> Load:
        """Write ``df`` beside all rows that the table has."""
        folder = self._new_folder(table_name, run_at)
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{table_name}/{folder}", compression=CODEC)
        before = self.current(table_name)
        return Load(run_at, table_name, (*(before.folders if before else ()), folder), df.schema.json())

    def remove_old_versions(self, table_name: str) -> list[str]:
        """Remove the folders that a table's current version does not use, also those of loads that died.

        Only folders that this object wrote are removed. The paths of all others are returned.
        """
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table_name}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        current = self.current(table_name)
        if current is None or not files.exists(path):
            return []
        used, left = {folder.partition("/")[0] for folder in current.folders}, []
        for found in files.listStatus(path):
            folder = found.getPath().getName()
            if folder in used:
                continue
            if (table_name, folder) in self.made:
                files.delete(found.getPath(), True)
            else:
                left.append(found.getPath().toString())
        return left
