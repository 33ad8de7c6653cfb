"""Spreadsheet and CSV exports as tables.

* ``scan_headed_sheet``: a sheet export whose first line names the columns.
* ``scan_positional_sheet``: the bank's deposit sheet, columns named by position.
* ``scan_exports``: blockchain-tracker CSV files with eight preamble lines
  before the header, read with their file identity and line numbers.
* ``case_requests_from_ids``: a typed list of public IDs as a case request.

Everything is read as text; typing and cleaning happen in the pipelines.
Blank cells stay empty strings, as the sheets hold them. Quotes inside quoted
cells are doubled. Each reader takes one file, or a drop folder that holds a
folder per file, named ``sheet=<tab>`` or ``file_name=<name>``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerscope import schemas

# Sheet header names of the monthly review sheet and the columns they fill.
REVIEW_SHEET_HEADERS = {
    "Rejected?": "rejected",
    "Primary Reason": "reason",
    "Rejected By?": "department",
    "Tx amount (current month)": "month_amount",
    "Tx Life": "life_amount",
}

# Export header names of the tracker files and the columns they fill.
EXPORT_HEADERS = {
    "DATE TIME": "date_time",
    "RISK": "risk",
    "TOTAL AMOUNT": "total_amount",
    "TRANSACTION ID": "transaction_id",
    "RECEIVED FROM": "received_from",
    "SENT TO": "sent_to",
    "ENTITY TYPE": "entity_type",
    "ENTITY NAME": "entity_name",
    "GEO": "geo",
    "ADDR. AMOUNT": "addr_amount",
}

# Lines before the header in a tracker export.
EXPORT_PREAMBLE_LINES = 8

# Text that never occurs in a sheet, used so that blank cells read as "" not null.
_NO_NULL = "\u0000"


def _text_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", _NO_NULL)
        .option("emptyValue", "")
        .option("escape", '"')
    )


def _as_text(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(x, T.StringType()) for x in names])


def _blank_as_empty(df: DataFrame) -> DataFrame:
    """Sheet cells are never null: a blank cell is an empty string."""
    return df.na.fill("")


def scan_headed_sheet(
    spark: SparkSession, path: str, rename: Mapping[str, str] | None = None, sheet: str | None = None, expected: Sequence[str] | None = None
) -> DataFrame:
    """Read a sheet export as text, columns named by its first line.

    ``rename`` maps header names to column names; ``sheet`` adds the month tab
    the export came from, which a drop folder gives by itself. All tabs of a
    folder must have the same header. A folder without files has no rows and the
    columns named in ``expected``.
    """
    if expected is not None and not spark.read.schema("line string").text(path).inputFiles():
        return spark.createDataFrame([], _as_text(expected))
    names = _text_reader(spark).csv(path).columns
    df = _blank_as_empty(_text_reader(spark).schema(_as_text(names)).option("enforceSchema", False).csv(path))
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    if sheet is not None:
        df = df.withColumn("sheet", F.lit(sheet))
    return df


def scan_positional_sheet(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Read the bank's deposit sheet export: a header line, then sixteen columns by position.

    ``sheet`` is the month tab the export came from; without it ``path`` is a drop folder.
    """
    names = [*schemas.BANK_DEPOSIT_COLUMNS, *(["sheet"] if sheet is None else [])]
    df = _blank_as_empty(_text_reader(spark).schema(_as_text(names)).option("enforceSchema", True).csv(path))
    return df.select((F.col("sheet") if sheet is None else F.lit(sheet)).alias("sheet"), *schemas.BANK_DEPOSIT_COLUMNS)


def _numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line of the files with ``file_name`` and its 1-based ``line_no``.

    A file may be split over many tasks. Each split numbers its own lines in
    read order, and the line counts of the earlier splits of the same file
    (from a table with one row per split) give the offset, so no task has to
    hold a whole file.
    """
    read = spark.read.text(list(paths))
    dropped = "file_name" in read.columns
    lines = (
        (spark.read.schema(_as_text(["value", "file_name"])).text(list(paths)) if dropped else read)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("file_name" if dropped else "_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    within = Window.partitionBy("_path", "_block").orderBy("_seq")
    lines = lines.withColumn("_pos", F.row_number().over(within))
    sizes = lines.groupBy("_path", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(offsets, ["_path", "_block"]).select(
        "_path", "file_name", (F.col("_offset") + F.col("_pos")).alias("line_no"), "value"
    )


def scan_exports(
    spark: SparkSession,
    paths: Sequence[str],
    source_of: Mapping[str, str] | None = None,
    preamble_lines: int = EXPORT_PREAMBLE_LINES,
    headers: Mapping[str, str] = EXPORT_HEADERS,
) -> DataFrame:
    """Read tracker CSV exports into the ``competitor_exports`` shape.

    The line after the preamble is each file's header; its column order is
    taken per file, so files with differently ordered columns read the same.
    ``source_of`` maps a file name to its competitor code (default: the file
    name up to ``_raw``). A blank field is null and a quoted empty field is
    an empty string. Assumes no quoted line breaks inside a field.
    """
    lines = _numbered_lines(spark, paths)
    width = len(headers)
    positional = T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(width)])
    as_array = F.array(*[F.col("_f")[f"c{i}"] for i in range(width)])
    csv_options = {"nullValue": _NO_NULL, "emptyValue": "", "escape": '"'}
    parsed = lines.withColumn("_f", F.from_csv("value", positional.simpleString(), csv_options)).withColumn(
        "_cells", as_array
    )
    header = parsed.where(F.col("line_no") == preamble_lines + 1).select("_path", F.col("_cells").alias("_names"))
    body = parsed.where(F.col("line_no") > preamble_lines + 1).join(header, "_path")
    cells = F.map_from_arrays(F.col("_names"), F.col("_cells"))

    if source_of:
        source = F.coalesce(*[F.when(F.col("file_name") == k, F.lit(v)) for k, v in source_of.items()])
    else:
        source = F.regexp_extract("file_name", r"^(.*?)_raw", 1)
    return body.select(
        source.alias("source"),
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        *[cells[name].alias(column) for name, column in headers.items()],
    )


def case_requests_from_ids(
    spark: SparkSession, case_id: int, public_ids: Sequence[str], requested_time: dt.datetime
) -> DataFrame:
    """A case request for a typed list of public IDs, in the order given."""
    rows = [(case_id, position, pid, requested_time) for position, pid in enumerate(public_ids)]
    return spark.createDataFrame(rows, schemas.CASE_REQUESTS)
