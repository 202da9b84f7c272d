"""Poll the sample table of the monitoring database as a stream.

``poll_samples`` reads the streaming format ``sample_table``. Its offset is the arrival clock
(``recv_clock``): each poll reads the rows that arrived after the last one, however old their own
clocks are, so late samples are never missed, and a restart goes on from the checkpoint. A poll is
split into clock ranges of about equal row counts, one task each.

The table is read either through a Python database driver (options ``driver``, ``dsn`` and ``table``)
or as Parquet files (option ``path``, any path that Arrow can open).
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from capsight.sources.ranges import equal_ranges

ARRIVAL = "recv_clock"
COLUMNS = ["itemid", "clock", "value", "ns", ARRIVAL]
SCHEMA = "itemid long, clock long, value long, ns int, recv_clock long"
#: Seconds of arrival clock that are counted together when a poll is split, and rows read at a time.
STEP, BATCH = 600, 20_000


class ParquetTable:
    """The sample table as Parquet files; counts come from their footers."""

    def __init__(self, options: dict):
        self.path = options["path"].removeprefix("file:")

    def _groups(self) -> Iterator[tuple[int, int, int]]:
        for fragment in ds.dataset(self.path, format="parquet").get_fragments():
            for group in fragment.row_groups:
                bounds = group.statistics.get(ARRIVAL)
                if bounds:
                    yield int(bounds["min"]), int(bounds["max"]), group.num_rows

    def newest(self) -> int | None:
        return max((most for _, most, _ in self._groups()), default=None)

    def counts(self, after: int, upto: int) -> dict[int, float]:
        """About how many rows arrived in each step: each row group's rows are spread evenly."""
        out: dict[int, float] = {}
        for least, most, rows in self._groups():
            steps = range(max(least, after + 1) // STEP, min(most, upto) // STEP + 1)
            for step in steps:
                out[step * STEP] = out.get(step * STEP, 0) + rows / (most // STEP - least // STEP + 1)
        return out

    def rows(self, after: int, upto: int) -> Iterator[pa.RecordBatch]:
        arrived = (pc.field(ARRIVAL) > after) & (pc.field(ARRIVAL) <= upto)
        return ds.dataset(self.path, format="parquet").to_batches(columns=COLUMNS, filter=arrived, batch_size=BATCH)


class DatabaseTable:
    """The sample table in a database, through a driver with Python's standard interface."""

    def __init__(self, options: dict):
        self.driver, self.dsn, self.table = options["driver"], options["dsn"], options.get("table", "history_uint")

    def _query(self, columns: str, rest: str = "") -> Iterator[list[tuple]]:
        with closing(importlib.import_module(self.driver).connect(self.dsn)) as connection:
            with closing(connection.cursor()) as cursor:
                cursor.execute(f"SELECT {columns} FROM {self.table} {rest}")
                while rows := cursor.fetchmany(BATCH):
                    yield rows

    def newest(self) -> int | None:
        found = next(self._query(f"MAX({ARRIVAL})"))[0][0]
        return None if found is None else int(found)

    def counts(self, after: int, upto: int) -> dict[int, float]:
        step = f"{ARRIVAL} - {ARRIVAL} % {STEP}"
        rest = f"WHERE {ARRIVAL} > {int(after)} AND {ARRIVAL} <= {int(upto)} GROUP BY {step}"
        return {int(at): int(n) for rows in self._query(f"{step}, COUNT(*)", rest) for at, n in rows}

    def rows(self, after: int, upto: int) -> Iterator[pa.RecordBatch]:
        rest = f"WHERE {ARRIVAL} > {int(after)} AND {ARRIVAL} <= {int(upto)}"
        for rows in self._query(", ".join(COLUMNS), rest):
            yield pa.RecordBatch.from_arrays([pa.array([int(v) for v in column]) for column in zip(*rows)], COLUMNS)


@dataclass
class ClockRange(InputPartition):
    """Arrivals after one second up to and including another."""

    after: int
    upto: int


class SampleReader(DataSourceStreamReader):
    """Plans polls on the driver and reads their clock ranges on the executors."""

    def __init__(self, options: dict):
        self.table = ParquetTable(options) if "path" in options else DatabaseTable(options)
        self.start, self.ranges = int(options.get("start", -1)), int(options.get("ranges", 8))
        self.until = int(options["until"]) if "until" in options else None
        self.beat, self.beat_from = int(options.get("beat", 0)), int(options.get("beatfrom", 0))

    def initialOffset(self) -> dict:
        return {"clock": self.start}

    def latestOffset(self) -> dict:
        if self.until is not None:
            return {"clock": self.until}
        newest = self.table.newest()
        return {"clock": self.start if newest is None else max(newest, self.start)}

    def partitions(self, start: dict, end: dict) -> list[ClockRange]:
        after, upto = start["clock"], end["clock"]
        if upto <= after:
            return []
        bounds = [b - 1 for b in equal_ranges(self.table.counts(after, upto), self.ranges) if after < b - 1 < upto]
        return [ClockRange(*r) for r in zip([after, *bounds], [*bounds, upto], strict=True)]

    def read(self, partition: ClockRange) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(c, pa.int32() if c == "ns" else pa.int64()) for c in COLUMNS])
        for batch in self.table.rows(partition.after, partition.upto):
            yield pa.RecordBatch.from_arrays([batch[c].cast(types.field(c).type) for c in COLUMNS], schema=types)
        if self.beat:
            behind = max(partition.after, self.beat_from) - self.beat_from
            beats = range(self.beat_from + (behind // self.beat + 1) * self.beat, partition.upto + 1, self.beat)
            yield pa.RecordBatch.from_arrays(
                [pa.array(beats if c == ARRIVAL else [None] * len(beats), types.field(c).type) for c in COLUMNS],
                schema=types)


class SampleTable(DataSource):
    """The format ``sample_table``.

    Further options: ``start``, the arrival clock after which the first poll begins; ``ranges``, the
    tasks of a poll; ``until``, an arrival clock up to which the table is known to be complete, in
    place of the newest one found. With ``beat`` and ``beatFrom``, a row that has only an arrival
    clock follows every ``beat`` seconds, so time goes on where nothing arrives.
    """

    @classmethod
    def name(cls) -> str:
        return "sample_table"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> SampleReader:
        return SampleReader({k.lower(): v for k, v in self.options.items()})


def poll_samples(spark: SparkSession, **options) -> DataFrame:
    """The sample table as a streaming DataFrame; see ``SampleTable`` for the options."""
    spark.dataSource.register(SampleTable)
    return spark.readStream.format("sample_table").options(
        **{k: v for k, v in options.items() if v is not None}).load()
