"""The quarterly warehouse: schedules of runs and the tables they leave.

The standard schedule runs at 00:00 UTC on the first day of each quarter from
2023-04-01 through 2025-04-01 (nine runs). A built warehouse is a
:class:`TableStore` in the session's shared folder; within one application a
build over the same staging folder and schedule is reused by every report,
as a team would point its reports at the warehouse tables instead of
rebuilding them per report.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans.quarantine import GatedRefresh
from lodgeflow.plans.refresh import BRONZE_AND_SILVER, ENTITIES, LAYERS, Refresh, RunInterrupted
from lodgeflow.session import configure, new_workspace
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.store import TableStore

UTC = dt.timezone.utc


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight UTC on the first day of each quarter from ``first`` to ``last``."""
    out = []
    y, m = first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.datetime(y, m, 1, tzinfo=UTC))
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return out


QUARTERLY_RUNS = tuple(quarter_starts(dt.date(2023, 4, 1), dt.date(2025, 4, 1)))
LAST_RUN = QUARTERLY_RUNS[-1]
RERUN_AT = dt.datetime(2025, 7, 1, tzinfo=UTC)

_lock = threading.Lock()
_built: dict[tuple, TableStore] = {}


def build(
    spark: SparkSession,
    staging_dir: str,
    runs: tuple[dt.datetime, ...] = QUARTERLY_RUNS,
    layers: tuple[str, ...] = LAYERS,
    as_written_dims: bool = False,
    interrupt: tuple[dt.datetime, str] | None = None,
    restart_delay: dt.timedelta = dt.timedelta(hours=1),
    extra_runs: tuple[dt.datetime, ...] = (),
    entities: tuple = ENTITIES,
    start_from: TableStore | None = None,
    repair: bool = False,
    refresh_type: type[Refresh] = Refresh,
) -> TableStore:
    """Run the schedule over ``staging_dir`` into a new store and return it.

    ``interrupt`` = (run, layer) stops that run after the layer, as a crash
    would; the next call resumes it with a clock ``restart_delay`` later that
    still sees only the rows landed by the interrupted run's time, then the
    schedule goes on. ``extra_runs`` follow the schedule (e.g. a rerun with no
    new input). ``start_from`` forks an existing store after its last run
    before the first of ``runs``, so shared runs are not repeated. With
    ``repair`` the runs also take the rows that earlier ones left behind.
    ``refresh_type`` is the kind of run.
    """
    configure(spark)
    staging = Staging(spark, staging_dir)
    schedule = tuple(runs) + tuple(extra_runs)
    if start_from is not None:
        done = [r for r in start_from.runs() if r < schedule[0]]
        store = start_from.fork(done[-1]) if done else None
    else:
        store = None
    store = store or TableStore(spark, new_workspace(spark, "warehouse"))
    refresh = refresh_type(staging, store, as_written_dims=as_written_dims, entities=entities)
    store.reports = []
    for run_at in schedule:
        if interrupt and run_at == interrupt[0]:
            try:
                refresh.run(run_at, layers_to_run=layers, interrupt_after=interrupt[1])
            except RunInterrupted:
                store.reports.append(
                    refresh.run(run_at + restart_delay, visible_until=run_at, layers_to_run=layers)
                )
            continue
        store.reports.append(refresh.run(run_at, layers_to_run=layers, repair=repair))
    return store


def staging_state(spark: SparkSession, staging_dir: str) -> tuple:
    """Files of the staging tables with their sizes and times, to notice new rows."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    state = []
    for entity in ENTITIES:
        path = hadoop.Path(f"{staging_dir.rstrip('/')}/{entity.name}.parquet")
        for file in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))


def warehouse(spark: SparkSession, staging_dir: str, variant: str = "quarterly") -> TableStore:
    """The warehouse built by a named variant of the schedule, reused per application.

    * ``quarterly``: the nine runs, all layers.
    * ``bronze_silver``: the nine runs, bronze and silver only.
    * ``as_written``: the nine runs with dimensions that filter on
      ``dbt_updated_at`` only.
    * ``restart``: run R5 stops after bronze and is resumed an hour later
      (forked from the quarterly build after R4).
    * ``rerun``: the nine runs plus one at 2025-07-01 with no new input
      (forked from the quarterly build after R9).
    * ``repaired``: the nine runs plus a repair at 2025-07-01 of what they
      left behind (forked likewise).
    * ``gated``: the nine runs behind a gate that holds bad bookings rows back.
    * ``full_load``: one bronze and silver run of bookings at 2025-04-01
      into an empty warehouse.
    """
    options = {
        "quarterly": {},
        "bronze_silver": {"layers": BRONZE_AND_SILVER},
        "as_written": {"as_written_dims": True},
        "restart": {"interrupt": (QUARTERLY_RUNS[4], "bronze"), "runs": QUARTERLY_RUNS[4:]},
        "rerun": {"runs": (RERUN_AT,)},
        "repaired": {"runs": (RERUN_AT,), "repair": True},
        "gated": {"refresh_type": GatedRefresh},
        "full_load": {
            "runs": (LAST_RUN,),
            "layers": BRONZE_AND_SILVER,
            "entities": (schemas.BOOKING,),
        },
    }[variant]
    if variant in ("restart", "rerun", "repaired"):
        options["start_from"] = warehouse(spark, staging_dir, "quarterly")
    key = (spark.sparkContext.applicationId, staging_dir.rstrip("/"), staging_state(spark, staging_dir), variant)
    with _lock:
        store = _built.get(key)
    if store is None:
        store = build(spark, staging_dir, **options)
        with _lock:
            store = _built.setdefault(key, store)
    return store


def table(spark: SparkSession, staging_dir: str, name: str, variant: str = "quarterly") -> DataFrame:
    """One table of a built warehouse, as of its last run."""
    store = warehouse(spark, staging_dir, variant)
    df = store.read(name)
    if df is None:
        raise KeyError(f"warehouse variant {variant!r} has no table {name!r}")
    return df


def table_sizes(store: TableStore, names: tuple[str, ...]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, counted by Spark."""
    parts = [
        store.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
