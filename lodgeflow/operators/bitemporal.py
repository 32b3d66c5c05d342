"""Change history on two time axes: when a version applied, and when it was known."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.session import send_library


def _rank(values: dict) -> tuple:
    """Orders attribute values with NULL as the smallest."""
    return tuple((v is not None, v) for v in values.values())


class KnownHistory:
    """The versions of one key as its changes become known, in the order in which they do.

    Holds one entry per time of change. A change touches only the versions next
    to it, so learning all changes of a key takes little more than sorting them.
    """

    def __init__(self):
        self.times: list[int] = []  # every time at which a row was recorded
        self.values: dict[int, dict] = {}  # the winning attributes of each time
        self.starts: list[int] = []  # the times that open a version
        self.standing: dict[int, tuple] = {}  # start -> (attributes, end, known since)

    def _open_or_not(self, at: int) -> None:
        """Note whether the attributes at index ``at`` differ from those before them."""
        time = self.times[at]
        opens = at == 0 or self.values[self.times[at - 1]] != self.values[time]
        place = bisect_left(self.starts, time)
        is_open = place < len(self.starts) and self.starts[place] == time
        if opens and not is_open:
            self.starts.insert(place, time)
        elif is_open and not opens:
            del self.starts[place]

    def learn(self, known_at: int, changes: Iterator[tuple[int, dict]]) -> Iterator[tuple]:
        """Take in all changes that became known at one time; yields the versions that end by it."""
        touched = set()
        for time, values in changes:
            before = self.values.get(time)
            if before is not None and _rank(before) >= _rank(values):
                continue
            if before is None:
                insort(self.times, time)
            self.values[time] = values
            at = bisect_left(self.times, time)
            around = self.times[at : at + 2]
            earlier = bisect_left(self.starts, time)
            touched.update(around, self.starts[max(0, earlier - 1) : earlier])
            for index in range(at, at + len(around)):
                self._open_or_not(index)
        for start in touched:
            place = bisect_right(self.starts, start)
            now = None
            if place and self.starts[place - 1] == start:
                now = (self.values[start], self.starts[place] if place < len(self.starts) else None)
            old = self.standing.get(start)
            if old and old[:2] == now:
                continue
            if old:
                yield self.standing.pop(start)[0], start, old[1], old[2], known_at
            if now:
                self.standing[start] = (*now, known_at)

    def rest(self) -> Iterator[tuple]:
        """The versions that still stand."""
        for start, (values, end, since) in self.standing.items():
            yield values, start, end, since, None


def bitemporal_history(
    changes: DataFrame, key: str, attributes: Sequence[str], ts: str = "created_at", known: str = "landed_at"
) -> DataFrame:
    """Every version that the history of ``key`` ever held, with the span in which it was known.

    The history known at K is what ``history_from_changes`` makes of the rows
    with ``known <= K``. A late row may add, split, end or change versions; the
    old form then ends at its ``known`` time and the new one begins there. Times
    are half-open, and NULL ends are open. Rows with a NULL key or time are ignored;
    exact repeats count once, from when the first one was known.

    Repeats are removed within tasks first. The changes of a key are then
    streamed, sorted, through one task that holds its present versions only, so
    neither a snapshot per time nor a pair of rows is ever formed.
    """
    values = [c for c in attributes if c != key]
    first_known = (
        changes.dropna(subset=[key, ts, known])
        .groupBy(key, F.unix_micros(ts).alias("_time"), *values)
        .agg(F.min(F.unix_micros(known)).alias("_known"))
    )
    in_order = first_known.repartition(key).sortWithinPartitions(key, "_known")
    spans = ("valid_from", "valid_to", "known_from", "known_to")
    kept = [changes.schema[c] for c in (key, *values)]
    schema = T.StructType(kept + [T.StructField(c, T.LongType()) for c in spans])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = pa.schema([first.schema.field(c) for c in (key, *values)] + [pa.field(c, pa.int64()) for c in spans])
        rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
        ready = []
        for value, group in groupby(rows, itemgetter(key)):
            history = KnownHistory()
            for known_at, together in groupby(group, itemgetter("_known")):
                found = history.learn(known_at, ((r["_time"], {c: r[c] for c in values}) for r in together))
                ready += [{key: value, **held, **dict(zip(spans, times))} for held, *times in found]
                if len(ready) >= 10_000:
                    yield pa.RecordBatch.from_pylist(ready, types)
                    ready = []
            ready += [{key: value, **held, **dict(zip(spans, times))} for held, *times in history.rest()]
        if ready:
            yield pa.RecordBatch.from_pylist(ready, types)

    send_library(changes.sparkSession.sparkContext.applicationId)
    found = in_order.mapInArrow(follow, schema)
    return found.select(key, *values, *[F.timestamp_micros(c).alias(c) for c in spans])
