"""Importing an archive of Arrow IPC day files into the day-partitioned store.

The older store kept one file per UTC day of ``start_time`` at
``YYYY/YYYY_MM/YYYY_MM_DD_latencies.arrows`` below its root, each holding Arrow
IPC *streams*.  Reopening a day appended a second stream to the same file, and
a process stopped mid-write leaves a cut-off batch at the end.  A plain stream
reader stops at the first end-of-stream marker and fails on a cut-off batch.

Here every file is a unit of work: the listing reads paths and sizes only
(no file content passes through Spark's file reader or the driver), files are
spread over tasks, and each task reads its files' streams one after another
with ``pyarrow.ipc`` and hands the record batches to Spark as Arrow
(``mapInArrow``), without a pandas round trip.  A damaged place is reported
with its file, stream, batch and byte offset, and reading goes on at the next
stream.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.schema import OBSERVATION_COLUMNS
from skylag.session import ship_library

# File name pattern of one archived day, relative to the archive root.
DAY_FILE_FORMAT = "%Y/%Y_%m/%Y_%m_%d_latencies.arrows"
DAY_FILE_GLOB = "*_latencies.arrows"

_TEXT = ["topic", "band", "coverage", "ingest_source", "instrument", "satellite_id", "section"]
_TIMES = ["reception_time", "start_time", "end_time", "create_time"]
READ_SCHEMA = (
    "topic STRING, band STRING, coverage STRING, ingest_source STRING, instrument STRING, "
    "satellite_id STRING, section STRING, reception_time TIMESTAMP, start_time TIMESTAMP, "
    "end_time TIMESTAMP, create_time TIMESTAMP, source_file STRING, stream INT, batch INT, "
    "damage STRING, damage_offset BIGINT"
)


def day_file(day: dt.date) -> str:
    """Path of ``day``'s file relative to the archive root."""
    return day.strftime(DAY_FILE_FORMAT)


def _arrow_schema() -> pa.Schema:
    ts = pa.timestamp("us", tz="UTC")
    return pa.schema([*[(c, pa.string()) for c in _TEXT], *[(c, ts) for c in _TIMES],
                      ("source_file", pa.string()), ("stream", pa.int32()), ("batch", pa.int32()),
                      ("damage", pa.string()), ("damage_offset", pa.int64())])


def _conform(batch: pa.RecordBatch, schema: pa.Schema, path: str, stream: int, index: int) -> pa.RecordBatch:
    """Batch in the store's columns: names matched without regard to case
    (``satellite_ID`` is ``satellite_id``), missing columns NULL, types cast."""
    by_name = {name.lower(): i for i, name in enumerate(batch.schema.names)}
    n = batch.num_rows
    arrays = []
    for field in schema:
        if field.name == "source_file":
            arrays.append(pa.array([path] * n, pa.string()))
        elif field.name == "stream":
            arrays.append(pa.array([stream] * n, pa.int32()))
        elif field.name == "batch":
            arrays.append(pa.array([index] * n, pa.int32()))
        elif field.name in ("damage", "damage_offset") or field.name not in by_name:
            arrays.append(pa.nulls(n, field.type))
        else:
            arrays.append(batch.column(by_name[field.name]).cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _damage(schema: pa.Schema, path: str, stream: int, index: int, error: Exception, offset: int) -> pa.RecordBatch:
    values = {"source_file": [path], "stream": [stream], "batch": [index],
              "damage": [f"{type(error).__name__}: {error}"], "damage_offset": [offset]}
    return pa.RecordBatch.from_arrays(
        [pa.array(values[f.name], f.type) if f.name in values else pa.nulls(1, f.type) for f in schema],
        schema=schema)


END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"
# A message starts with a marker and the length of its header, which for a schema is below 16 MB.
MESSAGE_START = re.compile(b"\xff\xff\xff\xff(?=...\x00)", re.DOTALL)
SEARCH_BYTES = 16 << 20


def next_stream(source: pa.NativeFile, start: int, end: int) -> int | None:
    """Place of the first schema message that begins in ``[start, end)``: there a new stream starts."""
    for at in range(start, end, SEARCH_BYTES):
        source.seek(at)
        # Seven bytes more, for a start that reaches beyond this piece.
        for match in MESSAGE_START.finditer(source.read(min(SEARCH_BYTES, end - at) + 7)):
            place = at + match.start()
            if place >= end:
                break
            source.seek(place + 4)
            length = int.from_bytes(source.read(4), "little")
            source.seek(place)
            try:
                if length and ipc.read_message(source.read(length + 8)).type == "schema":
                    return place
            except (OSError, EOFError, pa.ArrowException):
                continue
    return None


def read_streams(source: pa.NativeFile, path: str) -> Iterator[pa.RecordBatch]:
    """Every whole batch of every stream in a day file, and one damage row for each place that can't be read.

    A stream may lack its end marker.  A batch that was cut off may be followed
    by a new stream at once, whose bytes would pass as the missing ones; so a
    batch counts only if no stream starts within it.  After damage reading
    goes on at the next stream.
    """
    columns = _arrow_schema()
    size, place, stream, index, schema = source.size(), 0, -1, 0, None
    while place < size:
        source.seek(place)
        if source.read(8) == END_OF_STREAM:
            place, schema = place + 8, None
            continue
        source.seek(place)
        try:
            message = ipc.read_message(source)
            end = source.tell()
            if message.type == "schema":
                schema, stream, index = ipc.read_schema(message), stream + 1, 0
            else:
                if schema is None:
                    raise ValueError("no stream starts here")
                if next_stream(source, place + 1, end) is not None:
                    raise ValueError("the batch is cut off by another stream")
                yield _conform(ipc.read_record_batch(message, schema), columns, path, stream, index)
                index += 1
            place = end
        except (OSError, EOFError, pa.ArrowException, ValueError) as error:
            yield _damage(columns, path, max(stream, 0), index, error, place)
            found = next_stream(source, place + 1, size)
            place, schema = size if found is None else found, None


def read_day_file(path: str) -> Iterator[pa.RecordBatch]:
    """Batches and damage rows of one archived file (see ``read_streams``)."""
    import pyarrow.fs as pafs

    # Spark lists S3 objects under Hadoop's s3a scheme; PyArrow names it s3.
    uri = "s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path
    filesystem, inner = pafs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(inner) as source:
        yield from read_streams(source, path)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for listing in batches:
        for path in listing.column("path").to_pylist():
            yield from read_day_file(path)


def list_day_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length)`` of every day file below ``root``; file contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", DAY_FILE_GLOB).load(root).select("path", "length"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rows and damage reports of every day file below ``root`` (see ``READ_SCHEMA``).

    A row has ``damage`` NULL; a damage report has only its place and message.
    Files are hashed over ``spark.sql.shuffle.partitions`` tasks, so a task
    reads a few day files whatever the size of the archive.
    """
    ship_library(spark)
    files = list_day_files(spark, root)
    # A fixed task count: the listing is tiny, and adaptive execution would
    # otherwise coalesce it, and with it every file, into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, F.col("path")).select("path").mapInArrow(_read_files, READ_SCHEMA)


def read_archive_table(files: DataFrame) -> DataFrame:
    """The same for day files kept in a table: ``path`` and the base64 text ``content``."""
    spark = files.sparkSession
    ship_library(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield from read_streams(pa.BufferReader(content.as_buffer()), path)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").select("path", F.unbase64("content")).mapInArrow(read, READ_SCHEMA)


def archive_rows(read: DataFrame) -> DataFrame:
    """Observation rows of a read archive, with ``start_date``.

    A row without ``start_time`` keeps the day of the file it was found in, so
    no row is lost in the migration.
    """
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}_\d{2}_\d{2})_latencies\.arrows$", 1),
                         "yyyy_MM_dd")
    return (read.where(F.col("damage").isNull())
            .select(*OBSERVATION_COLUMNS, F.coalesce(F.to_date("start_time"), file_day).alias("start_date")))


def archive_damage(read: DataFrame) -> DataFrame:
    """``(source_file, stream, batch, damage_offset, damage)`` for every damaged file."""
    return read.where(F.col("damage").isNotNull()).select("source_file", "stream", "batch", "damage_offset",
                                                          "damage")
