"""CSV files delivered as texts in a table, each with a header of its own."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pryframe.operators.clean import conform_schema

#: Fields sent back to Spark at once.
_BATCH_FIELDS = 200_000

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each text after its header, with the header beside them."""
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            records = filter(None, csv.reader(io.StringIO(text.as_py() or "", newline="")))  # an empty line is no record
            header = next(records, None)
            held: list[list[str]] = []
            number, fields = 0, 0
            for record in records:
                held.append(record)
                fields += len(record)
                if fields >= _BATCH_FIELDS:
                    yield _part(batch, row, header, number, held)
                    number, fields, held = number + len(held), 0, []
            if held:
                yield _part(batch, row, header, number, held)


def _part(batch: pa.RecordBatch, row: int, header: list[str], number: int, records: list[list[str]]) -> pa.RecordBatch:
    file_id = batch.column("file_id")[row].as_py()
    return pa.RecordBatch.from_arrays(
        [
            pa.array([file_id] * len(records), batch.schema.field("file_id").type),
            pa.array(range(number + 1, number + len(records) + 1), pa.int64()),
            pa.array([header] * len(records), pa.list_(pa.string())),
            pa.array(records, pa.list_(pa.string())),
        ],
        ["file_id", "record_no", "header", "fields"],
    )


def records(files: DataFrame) -> DataFrame:
    """``file_id, record_no, header, fields`` for every record of the CSV texts in ``files``.

    Records end in LF or CRLF; a quoted field may hold commas, line breaks and doubled
    quotes; empty lines do not count.  A NULL or empty text, or a header alone, gives no row.
    """
    kind = files.schema["file_id"].dataType.simpleString()
    return files.select("file_id", "text").mapInArrow(_split, f"file_id {kind}, record_no long, header array<string>, fields array<string>")


def _value(name: str, kind: T.DataType) -> Column:
    """The field under the header ``name``; NULL if it is absent, empty, NA, or no number in a numeric column."""
    place = F.array_position("header", name)
    text = F.get("fields", F.nullif(place, F.lit(0)).cast("int") - 1)
    given = F.when(~text.isin("", "NA"), text)
    return F.when(given.rlike(_NUMBER), given).try_cast(kind) if isinstance(kind, T.NumericType) else given


def load_delivered(files: DataFrame, schema: T.StructType, index: str = "saved_index") -> tuple[DataFrame, DataFrame]:
    """All records as one table in the columns of ``schema``, and the records with too many fields.

    Columns are found by name, so their order in a file does not matter; one that a file
    lacks is NULL and further ones are left out.  ``index`` takes the row index that some
    files were saved with, under an empty first header.  A record with fewer fields than
    its header lacks the last ones; one with more is in the second table only
    (``file_id, record_no``), as its fields cannot be told apart.
    """
    found = records(files)
    long = F.size("fields") > F.size("header")
    saved = F.when(F.get("header", F.lit(0)) == "", F.get("fields", F.lit(0))).try_cast("bigint")
    columns = [_value(f.name, f.dataType).alias(f.name) for f in schema]
    table = found.where(~long).select("file_id", "record_no", saved.alias(index), *columns)
    fixed = [T.StructField("file_id", table.schema["file_id"].dataType), T.StructField("record_no", T.LongType()), T.StructField(index, T.LongType())]
    return conform_schema(table, T.StructType([*fixed, *schema])), found.where(long).select("file_id", "record_no")
