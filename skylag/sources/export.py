"""Writers that hand query results to other tools: JSON lines and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.functions.times import iso_offset_text

# Field order and names of an exported observation row.
EXPORT_FIELDS = [
    ("topic", "topic"), ("band", "band"), ("coverage", "coverage"), ("ingest_source", "ingest_source"),
    ("instrument", "instrument"), ("satellite_id", "satellite_ID"), ("section", "section"),
    ("reception_time", "reception_time"), ("start_time", "start_time"), ("end_time", "end_time"),
    ("create_time", "create_time"), ("latency", "latency"),
]


def json_lines(df: DataFrame, fields=EXPORT_FIELDS) -> DataFrame:
    """One JSON object per row in a column ``value``: explicit nulls, ISO times with '+00:00'."""
    cols = []
    for source, name in fields:
        col = F.col(source)
        if isinstance(df.schema[source].dataType, T.TimestampType):
            col = iso_offset_text(col)
        cols.append(col.alias(name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def json_array_export(df: DataFrame, path: str, fields=EXPORT_FIELDS) -> None:
    """Write all rows as one JSON array in one text file under ``path``, an object a line.

    One task writes the document, but row by row, so its size is no matter of memory.
    """
    spark = df.sparkSession
    ends = spark.createDataFrame([(0, "["), (2, "]")], "place INT, value STRING")
    lines = (json_lines(df, fields).select(F.lit(1).alias("place"), "value").unionByName(ends)
             .repartition(1).sortWithinPartitions("place").withColumn("line", F.monotonically_increasing_id()))
    comma = F.when((F.col("place") == 1) & (F.col("line") > 1), ",").otherwise("")
    lines.select(F.concat(comma, "value").alias("value")).write.mode("errorifexists").text(path)


def json_lines_export(df: DataFrame, path: str, fields=EXPORT_FIELDS) -> None:
    """Write rows as JSON lines text files under ``path``."""
    json_lines(df, fields).write.mode("errorifexists").text(path)


def csv_export(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rows as CSV with a header.

    NULL is an empty field; a value holding a comma, a double quote or a line
    break is quoted with inner quotes doubled; nothing is trimmed.  Timestamps
    are ISO text in UTC.  ``single_file`` writes one file, for a download.
    """
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            out = out.withColumn(f.name, F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
