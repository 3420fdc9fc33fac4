"""CSV files with a header row, written and read so that text survives the round trip.

Quoted fields may hold commas, quotes and line breaks; the reader therefore runs in
multi-line mode, which reads each file in one task (write many part files to keep
the read parallel).  NULL is an empty field; booleans are written as True/False.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.operators.groups import append_batches

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV parts with a header; booleans become True/False."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def column_names(header: str) -> list[str]:
    """Names in a header line: blank ones are called by their place, repeated ones are numbered."""
    names: list[str] = []
    for place, name in enumerate(next(csv.reader([header]), [])):
        name = name or f"Unnamed: {place}"
        repeats = sum(n == name or n.startswith(f"{name}.") and n[len(name) + 1 :].isdigit() for n in names)
        names.append(f"{name}.{repeats}" if repeats else name)
    return names


def _inferred(df: DataFrame) -> DataFrame:
    """Text columns as the first of whole numbers, numbers, times and booleans that fits all their values."""
    kinds = ("bigint", "double", "timestamp", "boolean")
    wrong = [F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(k).isNull()).alias(f"{i} {k}") for i, c in enumerate(df.columns) for k in kinds]
    wrong += [F.count(F.col(f"`{c}`")).alias(f"{i} values") for i, c in enumerate(df.columns)]
    found = df.agg(*wrong).first()
    columns = []
    for i, c in enumerate(df.columns):
        kind = next((k for k in kinds if not found[f"{i} {k}"]), "string") if found[f"{i} values"] else "string"
        columns.append(F.col(f"`{c}`").cast(kind).alias(c))
    return df.select(*columns)


def _read_by_header(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    """Read the files of each header together and match their columns by name."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    # One row per different header; Spark keeps the list of files on the driver anyway.
    kinds = first.groupBy(F.rtrim(F.regexp_replace("header", "^\ufeff", "")).alias("header")).agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy(F.col("files")[0]).collect()
    if not kinds:
        return reader.csv(path)
    parts = []
    for kind in kinds:
        text = T.StructType([T.StructField(name, T.StringType()) for name in column_names(kind["header"])])
        parts.append(reader.schema(text).csv([unquote(f) for f in kind["files"]]))
    return _inferred(append_batches(*parts))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    na_values: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header.

    With a schema, all files must have its columns in its order, and True/False text
    becomes boolean.  Without one, each file is read by its own header: columns are matched
    by name whatever their order, one that a file lacks is NULL there, a blank name becomes
    ``Unnamed: <place>``, and types are inferred from all values.  ``na_values`` are extra
    spellings of a missing value.
    """
    reader = spark.read.options(
        header="true", quote='"', escape='"', multiLine=str(multi_line).lower(),
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    if schema is None:
        df = _read_by_header(spark, reader, path)
    else:
        text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType)
                             for f in schema.fields])
        df = reader.schema(text).csv(path)
        df = df.select(*[
            (F.when(F.col(f"`{f.name}`") == "True", True).when(F.col(f"`{f.name}`") == "False", False)
             if isinstance(f.dataType, T.BooleanType) else F.col(f"`{f.name}`")).alias(f.name)
            for f in schema.fields
        ])
    for na in na_values:
        df = df.select(*[
            F.when(F.col(f"`{f.name}`") != F.lit(na), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ])
    return df


def roundtrip_check(df: DataFrame, path: str, sum_col: str) -> DataFrame:
    """Write, read back and compare row counts and a column sum (NULLs skipped)."""
    spark = df.sparkSession
    written = Observation()
    counted = [F.count(F.lit(1)).alias("rows_written"), F.sum(sum_col).cast("bigint").alias("sum_written")]
    write_csv(df.observe(written, *counted), path)  # counts what is written, as it is written
    w = spark.createDataFrame([(written.get["rows_written"], written.get["sum_written"])], "rows_written bigint, sum_written bigint")
    back = read_csv(spark, path, df.schema)
    r = back.agg(F.count(F.lit(1)).alias("rows_read"), F.sum(sum_col).cast("bigint").alias("sum_read"))
    j = w.crossJoin(r)
    same = (F.col("rows_written") == F.col("rows_read")) & F.col("sum_written").eqNullSafe(F.col("sum_read"))
    return j.select("rows_written", "rows_read", "sum_written", "sum_read", same.alias("matches"))
