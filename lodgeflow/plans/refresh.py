"""One incremental warehouse run, layer by layer, into a :class:`TableStore`.

A run at clock ``R`` (stamped on every row it writes) does, in order:

1. ``bronze``    append the visible staging rows newer than each bronze
                 table's high-water mark.
2. ``silver``    deduplicate each bronze increment and upsert it on the key.
                 Beside the next layers, checks compare the row counts of
                 staging and bronze and look for NULL and repeated silver keys.
3. ``snapshot``  type-2 history of silver hosts and listings.
4. ``calendar``  replace dim_date and the booking status lookup.
5. ``dim_host``, ``dim_listing``  publish changed history rows, upsert on
                 the surrogate key, then advance the workflow's watermark.
6. ``fct_bookings``  key and measure new silver bookings, upsert, advance.

Bronze and silver each commit to the load log once their tables are
written; the later layers commit together at the end of the run, with the
run's completion marker. If a run stops part-way, the next run (with a later
clock) skips the layers the unfinished run committed and resumes at the first
one it did not; uncommitted versions are simply never read.
An upsert reads and writes only the partitions that its increment touches; all
others keep their files. A table whose source did not change since it was
built is logged again with the files it has; only the control table and the
two lookups are always written. The load log keeps each load's start, end and
row counts, per partition for upserts.

:meth:`Refresh.repair` is a run that also takes the rows that earlier runs
left behind. :meth:`Refresh.rebuild_gold` makes the gold layer anew from
stored silver and history. :meth:`Refresh.erase_hosts` takes hosts' names out of
all layers and keeps them out of later runs.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.functions.keys import packed_keys, unpacked_keys
from lodgeflow.operators.checks import check_count_match, check_not_null, check_unique
from lodgeflow.operators.increments import EMPTY_TABLE_MARK, get_watermark
from lodgeflow.operators.merge import PARTITION, in_partitions, merge_upsert, partition_changes, with_stored_partition
from lodgeflow.plans import layers
from lodgeflow.sources.seeds import load_booking_status
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import Load, TableStore

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "snapshot", "calendar", "dim_host", "dim_listing", "fct_bookings")
BRONZE_AND_SILVER = ("bronze", "silver")
# Phases run in order, and the load log is written after each, so a restart can
# skip it. The tables inside a phase that do not depend on each other are
# written by concurrent Spark jobs (submitted from driver threads).
PHASES = (
    ("bronze",),
    ("silver",),
    ("snapshot", "calendar", "dim_host", "dim_listing", "fct_bookings"),
)
ENTITIES = (schemas.BOOKING, schemas.HOST, schemas.LISTING)
SILVER_PARTITIONS = ("year", "month", "day")
LISTING_PARTITIONS = ("country",)
FACT_PARTITIONS = ("booking_date_key",)
#: Hosts whose names no layer may hold.
ERASED_HOSTS = "erased_hosts"
#: Tables that hold host names, and how they are partitioned.
NAMED_TABLES = {"bronze_hosts": ("_bronze_load_date",), "silver_hosts": SILVER_PARTITIONS, "snp_hosts": (), "dim_host": ()}
# Size of the distinct-count sketch stored with each bronze load: 2 ** 14
# registers estimate within about 1 %.
SKETCH_SIZE = 14


class RunInterrupted(RuntimeError):
    """A run stopped on request after a layer, as a crash there would."""


@dataclass
class RunReport:
    run_at: dt.datetime
    layers: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    check_failures: list[dict] = field(default_factory=list)


def _iso(value) -> str | None:
    """UTC ISO text of a collected timestamp (naive ones are in local time)."""
    return None if value is None else value.astimezone(dt.timezone.utc).isoformat()


def _from_iso(value):
    return None if value is None else dt.datetime.fromisoformat(value)


def _utc(value):
    """A collected timestamp as an aware UTC datetime (naive ones are local time)."""
    return None if value is None else value.astimezone(dt.timezone.utc)


def bronze_table(entity: schemas.Entity) -> str:
    return f"bronze_{entity.name}"


def silver_table(entity: schemas.Entity) -> str:
    return f"silver_{entity.name}"


def snapshot_table(entity: schemas.Entity) -> str:
    return f"snp_{entity.name}"


class Refresh:
    """Runs of the warehouse over one staging folder into one store."""

    def __init__(
        self,
        staging: Staging,
        store: TableStore,
        as_written_dims: bool = False,
        entities: tuple[schemas.Entity, ...] = ENTITIES,
    ):
        self.staging = staging
        self.store = store
        self.spark = staging.spark
        self.as_written_dims = as_written_dims
        self.entities = entities

    # -- runs ------------------------------------------------------------
    def run(
        self,
        run_at: dt.datetime,
        visible_until: dt.datetime | None = None,
        layers_to_run: tuple[str, ...] = LAYERS,
        interrupt_after: str | None = None,
        repair: bool = False,
    ) -> RunReport:
        """One run stamped ``run_at`` over the staging rows landed by ``visible_until``."""
        visible_until = visible_until or run_at
        skip = [layer for layer in LAYERS if layer in self._unfinished(run_at)]
        report = RunReport(run_at, skipped=[x for x in layers_to_run if x in skip])
        checks = [
            lambda: self._check(run_at, "bronze_checks", self.count_checks(visible_until), report),
            lambda: self._check(run_at, "silver_checks", self.key_checks(), report),
        ]
        for phase in PHASES:
            todo = [layer for layer in phase if layer in layers_to_run and layer not in skip]
            if not todo:
                continue
            if phase == ("bronze",):
                load = self._bronze_repair if repair else self._bronze_increment
                concurrently([self._timed("bronze", load, e, run_at, visible_until) for e in self.entities])
            elif phase == ("silver",):
                load = self._silver_repair if repair else self._silver_increment
                concurrently([self._timed("silver", load, e, run_at) for e in self.entities])
            else:
                # The checks only read bronze and silver, which the gold layer leaves alone.
                concurrently([lambda todo=todo: self._gold(todo, run_at), *checks])
                checks = []
            for layer in todo:
                self.store.mark(run_at, layer)
            if phase != PHASES[-1]:
                self.store.commit()
            report.layers.extend(todo)
            if interrupt_after in todo:
                raise RunInterrupted(f"run {run_at} stopped after {interrupt_after}")
        concurrently(checks)
        self.store.mark(run_at, "complete")
        self.store.commit()
        return report

    def repair(self, run_at: dt.datetime) -> RunReport:
        """A run that appends every staging row that bronze lacks, however old, and carries it to the fact.

        Silver takes the newest row of each key that the append touched, so a
        late row never replaces a newer one. Repairing again changes no data.
        """
        return self.run(run_at, repair=True)

    def rebuild_gold(self, run_at: dt.datetime, status: DataFrame) -> None:
        """Replace dimensions, calendar, status lookup and fact from stored silver and history.

        Old gold tables and watermarks play no part, so every fact row is
        keyed on the complete dimensions and on ``status``. That is written
        first, so a malformed row stops the run before gold changes; nothing
        counts until all tables are written.
        """
        self._unfinished(run_at)
        write = self.store.write
        self._timed("calendar", lambda: write(status.coalesce(1), "dim_booking_status", run_at))()

        def dimension(entity: schemas.Entity, wf_name: str, partition_by: Sequence[str]) -> Load:
            rows = layers.dimension_rows(self.store.read(snapshot_table(entity)), entity, None)
            return self._built_from(snapshot_table(entity), write(rows, wf_name, run_at, partition_by))

        concurrently(
            [
                self._timed("calendar", self._dim_date, run_at),
                self._timed("dim_host", dimension, schemas.HOST, "dim_host", ()),
                self._timed("dim_listing", dimension, schemas.LISTING, "dim_listing", LISTING_PARTITIONS),
            ]
        )
        rows = self._keyed_bookings(self.store.read(silver_table(schemas.BOOKING)), run_at)
        fact = lambda: write(unpacked_keys(rows, layers.HASHED_KEYS), "fct_bookings", run_at, FACT_PARTITIONS)
        self._timed("fct_bookings", lambda: self._built_from(silver_table(schemas.BOOKING), fact()))()
        self._advance_watermarks(schemas.GOLD_WORKFLOWS, run_at)
        self.store.mark(run_at, "complete")
        self.store.commit()

    def erase_hosts(self, run_at: dt.datetime, requests: DataFrame) -> list[str]:
        """Set the names of the hosts in ``requests`` (``host_id``) to NULL in every layer, for good.

        Nothing else changes: rows, keys, versions and watermarks stay. The hosts
        are listed in ``erased_hosts``, and later runs read their names as NULL
        from staging. Older versions of the tables are removed, as they hold the
        names. Returns the folders that stay because another process wrote them;
        their owner has to remove them. NULL ids are ignored, and erasing again
        changes nothing.
        """
        if self._unfinished(run_at):
            raise ValueError("the last run did not finish; resume it before erasing")
        known, asked = self.store.read(ERASED_HOSTS), requests.select(F.col("host_id").cast("bigint")).where("host_id IS NOT NULL")
        if known is None or not asked.join(known, "host_id", "left_anti").isEmpty():
            listed = asked if known is None else asked.unionByName(known)
            self.store.stage(self.store.write(listed.distinct(), ERASED_HOSTS, run_at), "erase")
        erased = self.store.read(ERASED_HOSTS)

        def erase(table: str, partition_by: Sequence[str]) -> None:
            rows = self.store.read(table)
            if rows is None or rows.where("host_name IS NOT NULL").join(erased, "host_id", "left_semi").isEmpty():
                return
            metrics = self.store.current(table).metrics
            load = self.store.write(layers.without_names(rows, erased), table, run_at, partition_by)
            self.store.stage(load.measured(**metrics), "erase")

        concurrently([lambda t=t, p=p: erase(t, p) for t, p in NAMED_TABLES.items()])
        self.store.mark(run_at, "complete")
        self.store.commit()
        left = [folder for table in NAMED_TABLES for folder in self.store.remove_old_versions(table)]
        if left:
            log.warning("folders written by other processes may still hold erased names: %s", left)
        return left

    def _unfinished(self, run_at: dt.datetime) -> list[str]:
        """Steps that the last run committed, if it stopped before its end."""
        runs = self.store.runs()
        if not runs:
            return []
        if run_at <= runs[-1]:
            raise ValueError(f"run clock {run_at} is not after the last run {runs[-1]}")
        done = self.store.steps_of(runs[-1])
        if "complete" in done:
            return []
        log.warning("run %s did not finish; resuming after %s", runs[-1], done)
        return done

    def _timed(self, step: str, load: Callable[..., Load], *arguments) -> Callable[[], None]:
        """A task that stages what ``load`` returns, with the time it took in the load log."""

        def work() -> None:
            started = dt.datetime.now(dt.timezone.utc)
            loaded = load(*arguments)
            ended = dt.datetime.now(dt.timezone.utc)
            self.store.stage(loaded.measured(started_at=_iso(started), ended_at=_iso(ended)), step)

        return work

    def _upsert(
        self,
        rows: DataFrame,
        table: str,
        run_at: dt.datetime,
        keys: Sequence[str],
        updates: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> Load:
        """Merge ``rows`` into a table, reading and writing only the partitions that change.

        Hashed keys are bytes until the rows are written, so that a merge shuffles half as much for each.
        """
        target, columns = self.store.read(table), rows.columns
        target = None if target is None else packed_keys(target, layers.HASHED_KEYS)
        rows = with_stored_partition(target, packed_keys(rows, layers.HASHED_KEYS), keys, partition_by).persist()
        text = lambda merged: unpacked_keys(merged, layers.HASHED_KEYS)
        try:
            changes = [r.asDict() for r in partition_changes(target, rows, keys, partition_by).collect()]
            counts = {
                "inserted_rows": sum(c["inserted_rows"] for c in changes),
                "updated_rows": sum(c["updated_rows"] for c in changes),
                "partitions": changes,
            }
            if target is None:
                return self.store.write(text(rows.select(*columns)), table, run_at, partition_by).measured(**counts)
            if not changes:
                return self._again(table, run_at).measured(**counts)
            if not partition_by:
                return self.store.write(text(merge_upsert(target, rows, keys, updates)), table, run_at).measured(**counts)
            touched = in_partitions(target, partition_by, [c[PARTITION] for c in changes])
            # Few partitions are spread over many tasks, many partitions need one task each.
            tasks = -(-2 * int(self.spark.conf.get("spark.sql.shuffle.partitions")) // len(changes))
            merged = merge_upsert(touched, rows, keys, updates, partition_by=partition_by, tasks_per_partition=tasks)
            return self.store.write_partitions(text(merged), table, run_at, partition_by, clustered=True).measured(**counts)
        finally:
            rows.unpersist()

    def _again(self, table: str, run_at: dt.datetime, **metrics) -> Load:
        """The stored version once more, for a run that changes nothing in it."""
        current = self.store.current(table)
        return Load(run_at, table, current.folders, current.schema_json, metrics)

    # -- bronze ----------------------------------------------------------
    def _visible(self, entity: schemas.Entity, until: dt.datetime) -> DataFrame:
        """Staging rows landed by ``until``, without the names of erased hosts."""
        rows = self.staging.visible(entity.name, until)
        erased = self.store.read(ERASED_HOSTS) if entity is schemas.HOST else None
        return rows if erased is None else layers.without_names(rows, erased)

    def _bronze_increment(self, entity: schemas.Entity, run_at, visible_until) -> Load:
        """Append the visible rows above the table's mark: its largest ``created_at`` so far.

        The mark is kept in the load log, so no run rescans bronze for it. It
        is 1900-01-01 if bronze has no rows, and None if it does not exist.
        """
        before = self.store.current(bronze_table(entity))
        mark = (_from_iso(before.metrics["next_mark"]) or EMPTY_TABLE_MARK) if before else None
        visible = self._visible(entity, visible_until)
        return self._append(layers.bronze_rows(visible, entity, mark, run_at), entity, run_at, mark)

    def _bronze_repair(self, entity: schemas.Entity, run_at, visible_until) -> Load:
        """Append every visible row that bronze lacks."""
        bronze = self.store.read(bronze_table(entity))
        missing = layers.missing_rows(self._visible(entity, visible_until), bronze, entity)
        mark = _from_iso(self.store.current(bronze_table(entity)).metrics["next_mark"])
        return self._append(layers.add_ingest_metadata(missing, run_at), entity, run_at, mark)

    def _append(self, rows: DataFrame, entity: schemas.Entity, run_at, mark) -> Load:
        """Append rows to bronze; their count, mark and key sketch are observed while they are written."""
        seen = Observation(f"appended_{entity.name}_{uuid.uuid4().hex[:8]}")
        observed = rows.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.max("created_at").alias("max_created_at"),
            F.base64(F.hll_sketch_agg(entity.key, F.lit(SKETCH_SIZE))).alias("keys"),
        )
        load = self.store.append(observed, bronze_table(entity), run_at, ("_bronze_load_date",))
        marks = [m for m in (mark, _utc(seen.get["max_created_at"])) if m is not None]
        return load.measured(
            high_water_mark=_iso(mark),
            next_mark=_iso(max(marks, default=None)),
            appended_rows=seen.get["rows"],
            key_sketch=seen.get["keys"],
        )

    def count_checks(self, visible_until: dt.datetime) -> DataFrame:
        """Staging tables whose visible rows are more or fewer than those of their bronze table."""
        parts = []
        for entity in self.entities:
            bronze = self.store.read(bronze_table(entity))
            failed = check_count_match(self._visible(entity, visible_until), bronze)
            parts.append(
                failed.select(
                    F.lit(entity.name).alias("table_name"),
                    F.lit("count_match").alias("check_name"),
                    F.col("difference").alias("failures"),
                    "source_count",
                    "bronze_count",
                )
            )
        return reduce(DataFrame.unionByName, parts)

    # -- silver ----------------------------------------------------------
    def _silver_increment(self, entity: schemas.Entity, run_at) -> Load:
        """Upsert the newest row per key among the bronze rows loaded since the last silver load."""
        before = self.store.current(silver_table(entity))
        mark = _from_iso(before.metrics["silver_mark"]) if before else None
        increment = layers.silver_increment(self.store.read(bronze_table(entity)), mark)
        # The load log knows how many rows each bronze load appended.
        loads = [x for x in self.store.history(bronze_table(entity)) if x.step == "bronze"]
        size = sum(x.metrics["appended_rows"] for x in loads if mark is None or _utc(x.run_at) > mark)
        if before and not size:
            counts = dict.fromkeys(("increment_rows", "deduplicated_rows", "inserted_rows", "updated_rows"), 0)
            return self._again(silver_table(entity), run_at, **counts, silver_mark=_iso(mark))
        load = self._to_silver(layers.silver_dedup(increment, entity), entity, run_at)
        return load.measured(increment_rows=size, silver_mark=_iso(run_at if size else mark))

    def _silver_repair(self, entity: schemas.Entity, run_at) -> Load:
        """Upsert what the repaired bronze rows add to silver or correct in it."""
        bronze, silver = self.store.read(bronze_table(entity)), self.store.read(silver_table(entity))
        load = self._to_silver(layers.silver_repairs(bronze, silver, entity, run_at), entity, run_at)
        # Later loads start after this one: they must not take the late rows for new ones.
        return load.measured(
            increment_rows=self.store.current(bronze_table(entity)).metrics["appended_rows"], silver_mark=_iso(run_at)
        )

    def _to_silver(self, newest: DataFrame, entity: schemas.Entity, run_at) -> Load:
        rows = layers.silver_rows(newest, entity, run_at)
        updates = layers.silver_updates(entity)
        load = self._upsert(rows, silver_table(entity), run_at, [entity.key], updates, SILVER_PARTITIONS)
        return load.measured(deduplicated_rows=load.metrics["inserted_rows"] + load.metrics["updated_rows"])

    def key_checks(self) -> DataFrame:
        """Silver keys that are NULL or repeated: one row per failing check."""
        parts = []
        for entity in self.entities:
            silver = self.store.read(silver_table(entity))
            nulls = check_not_null(silver, entity.key).agg(F.count(F.lit(1)).alias("failures"))
            repeats = check_unique(silver, entity.key).agg(F.count(F.lit(1)).alias("failures"))
            for name, df in (("not_null", nulls), ("unique", repeats)):
                parts.append(
                    df.where(F.col("failures") > 0).select(
                        F.lit(f"silver_{entity.name}").alias("table_name"),
                        F.lit(name).alias("check_name"),
                        F.col("failures").cast("bigint").alias("failures"),
                    )
                )
        return reduce(DataFrame.unionByName, parts)

    def _check(self, run_at, step: str, failures: DataFrame, report: RunReport) -> None:
        rows = [r.asDict() for r in failures.collect()]
        for r in rows:
            log.warning("check failed at %s: %s", run_at, r)
        self.store.mark(run_at, step, {"failures": rows})
        report.check_failures += rows

    # -- snapshots and gold ----------------------------------------------
    def _gold(self, todo: list[str], run_at) -> None:
        """Snapshots, calendar, dimensions, fact, then the watermarks.

        The host chain (snapshot, dim_host), the listing chain (snapshot,
        dim_listing) and the calendar are independent and run concurrently;
        the fact needs both dimensions. The watermarks of the workflows
        loaded in this run advance together, after their tables are written.
        """

        def chain(entity: schemas.Entity, wf_name: str, partition_by=()):
            def work():
                if "snapshot" in todo:
                    self._timed("snapshot", self._snapshot, entity, run_at)()
                if wf_name in todo:
                    self._timed(wf_name, self._dimension, entity, wf_name, self._watermark(wf_name), run_at, partition_by)()

            return work

        dimensions = ((schemas.HOST, "dim_host", ()), (schemas.LISTING, "dim_listing", LISTING_PARTITIONS))
        tasks = [chain(*dimension) for dimension in dimensions if dimension[0] in self.entities]
        if "calendar" in todo:
            tasks += [self._timed("calendar", self._dim_date, run_at), self._timed("calendar", self._status_seed, run_at)]
        concurrently(tasks)
        if "fct_bookings" in todo:
            self._timed("fct_bookings", self._fct_bookings, self._watermark("fct_bookings"), run_at)()
        self._advance_watermarks([wf for wf in schemas.GOLD_WORKFLOWS if wf in todo], run_at)

    def _advance_watermarks(self, workflows: Sequence[str], run_at) -> None:
        if not workflows:
            return
        control = layers.set_watermarks(self.store.read("control_table"), self.spark, workflows, run_at)
        self.store.stage(self.store.write(control.coalesce(1), "control_table", run_at), "watermarks")

    def _watermark(self, wf_name: str):
        """The workflow's watermark, or None (no filter) when its table is new."""
        if not self.store.has(wf_name):
            return None
        return get_watermark(self.store.read("control_table"), wf_name)

    def _unchanged(self, table: str, source: str) -> bool:
        """Whether ``table`` was built from the current version of ``source``."""
        built = self.store.current(table)
        return built is not None and built.metrics.get("source") == list(self.store.current(source).folders)

    def _built_from(self, source: str, load: Load) -> Load:
        """The load with the version of ``source`` that it was built from."""
        return load.measured(source=list(self.store.current(source).folders))

    def _snapshot(self, entity: schemas.Entity, run_at) -> Load:
        table, source = snapshot_table(entity), silver_table(entity)
        if self._unchanged(table, source):
            return self._built_from(source, self._again(table, run_at))
        history = layers.snapshot(self.store.read(table), self.store.read(source), entity, run_at)
        return self._built_from(source, self.store.write(history, table, run_at))

    def _dim_date(self, run_at) -> Load:
        return self.store.write(layers.dim_date(self.spark).coalesce(1), "dim_date", run_at)

    def _status_seed(self, run_at) -> Load:
        return self.store.write(load_booking_status(self.spark).coalesce(1), "dim_booking_status", run_at)

    def _dimension(self, entity: schemas.Entity, wf_name: str, mark, run_at, partition_by) -> Load:
        source = snapshot_table(entity)
        if self._unchanged(wf_name, source):
            return self._built_from(source, self._again(wf_name, run_at))
        rows = layers.dimension_rows(self.store.read(source), entity, mark, as_written=self.as_written_dims)
        key = layers.DIM_KEYS[entity.name]
        load = self._upsert(rows, wf_name, run_at, [key], layers.DIMENSION_UPDATES, partition_by)
        return self._built_from(source, load)

    def _keyed_bookings(self, silver: DataFrame, run_at) -> DataFrame:
        """Fact rows of silver bookings, their dimension keys as bytes."""
        tables = (packed_keys(self.store.read(t), layers.HASHED_KEYS) for t in ("dim_listing", "dim_host", "dim_booking_status"))
        return layers.fact_rows(silver, *tables, run_at)

    def _fct_bookings(self, mark, run_at) -> Load:
        source = silver_table(schemas.BOOKING)
        if self._unchanged("fct_bookings", source):
            return self._built_from(source, self._again("fct_bookings", run_at))
        silver = self.store.read(source)
        if mark is not None:
            silver = silver.where(F.col("_silver_loaded_at") > F.lit(mark).cast("timestamp"))
        rows = self._keyed_bookings(silver, run_at)
        load = self._upsert(rows, "fct_bookings", run_at, ["booking_id"], layers.FACT_UPDATES, FACT_PARTITIONS)
        return self._built_from(source, load)


def concurrently(tasks: list[Callable[[], None]]) -> None:
    """Run independent driver-side steps (each submitting Spark jobs) in threads.

    Spark schedules jobs from several threads side by side; small tables'
    writes then overlap instead of queueing. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
