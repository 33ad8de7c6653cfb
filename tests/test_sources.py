import csv
import datetime as dt
import io
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerscope import schemas
from tellerscope.plans import reconciliation, screening
from tellerscope.session import output_folder
from tellerscope.sources import (
    Tables,
    case_requests_from_ids,
    read_back,
    read_table,
    replace_feed,
    scan_exports,
    scan_headed_sheet,
    scan_positional_sheet,
    write_by_key,
    write_report,
)
from tellerscope.sources.sheets import EXPORT_HEADERS
from tests.compare import rows_of_spark


def _csv_field(value):
    if value is None:
        return ""
    if value == "":
        return '""'
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow([value])
    return buf.getvalue()


def _sorted(rows):
    return sorted(rows, key=repr)


def test_exports_round_trip_across_file_splits(spark, root, tmp_path):
    table = pq.read_table(os.path.join(root, "competitor_exports.parquet")).to_pylist()
    by_file = {}
    for row in table:
        by_file.setdefault(row["file_name"], []).append(row)
    rng = random.Random(5)
    paths, sources = [], {}
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        assert [r["line_no"] for r in rows] == list(range(10, 10 + len(rows)))
        order = list(EXPORT_HEADERS.items())
        rng.shuffle(order)
        # Made-up preamble text for the test; the real exports carry tracker notes here.
        lines = [f"report line {i}, generated for the test" for i in range(8)]
        lines.append(",".join(header for header, _ in order))
        for r in rows:
            lines.append(",".join(_csv_field(r[column]) for _, column in order))
        path = os.path.join(tmp_path, name)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append(path)
        sources[name] = rows[0]["source"]

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = rows_of_spark(scan_exports(spark, paths, sources))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = rows_of_spark(read_table(spark, root, "competitor_exports"))
    assert _sorted(got) == _sorted(want)


def test_headed_sheet_keeps_blank_cells_as_empty_text(spark, root, tmp_path):
    table = pq.read_table(os.path.join(root, "review_log.parquet")).to_pylist()
    sheet = table[0]["sheet"]
    rows = [r for r in table if r["sheet"] == sheet]
    headers = {
        "Review Date": "review_date", "Public ID": "public_id", "Rejected?": "rejected",
        "Primary Reason": "reason", "Rejected By?": "department", "Tx amount (current month)": "month_amount",
        "Tx Life": "life_amount", "Notes": "notes",
    }
    path = os.path.join(tmp_path, "review.csv")
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(headers)
        for r in rows:
            writer.writerow([r[c] for c in headers.values()])
    got = scan_headed_sheet(spark, path, rename=headers, sheet=sheet).select(*schemas.REVIEW_LOG.fieldNames())
    want = read_table(spark, root, "review_log").where(F.col("sheet") == sheet)
    assert _sorted(rows_of_spark(got)) == _sorted(rows_of_spark(want))


def test_positional_sheet(spark, root, tmp_path):
    table = pq.read_table(os.path.join(root, "bank_deposits.parquet")).to_pylist()
    sheet = table[0]["sheet"]
    rows = [r for r in table if r["sheet"] == sheet]
    path = os.path.join(tmp_path, "deposits.csv")
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow([f"Column {i}" for i in range(16)])
        for r in rows:
            writer.writerow([r[c] for c in schemas.BANK_DEPOSIT_COLUMNS])
    got = scan_positional_sheet(spark, path, sheet)
    want = read_table(spark, root, "bank_deposits").where(F.col("sheet") == sheet)
    assert _sorted(rows_of_spark(got)) == _sorted(rows_of_spark(want))


def test_schema_is_checked_before_rows_are_read(spark, root, tmp_path):
    bad = read_table(spark, root, "machines").withColumn("machine_id", F.col("machine_id").cast("string"))
    bad.write.parquet(os.path.join(tmp_path, "machines.parquet"))
    with pytest.raises(schemas.SchemaMismatch, match="machine_id"):
        read_table(spark, str(tmp_path), "machines")


def test_case_requests_from_typed_ids(spark, root):
    accounts = read_table(spark, root, "accounts")
    known = [r["public_id"] for r in accounts.limit(2).collect()]
    requests = case_requests_from_ids(spark, 1, [f"  {known[0].lower()} ", known[1], "NOBODY"], dt.datetime(2021, 3, 1))
    from tellerscope.plans.case_file import load_case_requests

    found = [r["found"] for r in load_case_requests(requests, accounts).orderBy("position").collect()]
    assert found == [True, True, False]


def test_reports_are_replaced_and_empty_keys_write_nothing(spark, tmp_path):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_report({"t": first}, str(tmp_path))
    write_report({"t": first.where("k = 1")}, str(tmp_path))
    assert [tuple(r) for r in read_back(spark, os.path.join(tmp_path, "t")).collect()] == [(1, "a")]

    keyed = os.path.join(tmp_path, "keyed")
    write_by_key(first, keyed, ["k"])
    write_by_key(spark.createDataFrame([(2, "c")], "k int, v string"), keyed, ["k"])
    assert sorted(tuple(r) for r in read_back(spark, keyed).select("k", "v").collect()) == [(1, "a"), (2, "c")]
    assert sorted(n for n in os.listdir(keyed) if n.startswith("k=")) == ["k=1", "k=2"]

    feeds = os.path.join(tmp_path, "feeds")
    replace_feed(spark.createDataFrame([("x", 1)], "source string, n int"), feeds, "source")
    replace_feed(spark.createDataFrame([("x", 2)], "source string, n int"), feeds, "source")
    assert [tuple(r) for r in read_back(spark, feeds).select("source", "n").collect()] == [("x", 2)]


def test_monthly_reports_rerun_replaces_the_month(spark, root, tmp_path):
    t = Tables(spark, root)
    as_of = screening.DEFAULT_AS_OF
    screens = screening.monthly_screens(t, as_of)
    out = str(tmp_path / "screens")
    screening.write_monthly_reports(screens, out, as_of)
    screening.write_monthly_reports(screens, out, as_of)
    back = read_back(spark, out)
    expected = screening.tag_screens(screens).count()
    assert back.count() == expected
    assert {r["screen"] for r in back.select("screen").distinct().collect()} <= {"stacking", "shared_wallet", "high_volume"}


def test_reconciliation_writes_one_folder_per_settle_date(spark, root, tmp_path):
    t = Tables(spark, root)
    matched = reconciliation.reconcile_deposits(
        t.bank_deposits, t.cash_collections, t.machines, t.machine_groups, reconciliation.DEFAULT_SETTLE_DATES
    )
    out = str(tmp_path / "recon")
    reconciliation.write_reconciliation(matched, out)
    dates = {r["settle_date"] for r in matched.select("settle_date").distinct().collect()}
    folders = {name for name in os.listdir(out) if name.startswith("settle_date=")}
    assert folders == {f"settle_date={d.isoformat()}" for d in dates}


def test_high_volume_report_has_one_output_per_band_and_rerun_replaces_it(spark, root, tmp_path):
    t = Tables(spark, root)
    as_of = screening.DEFAULT_AS_OF
    report = screening.high_volume_customers(t.transactions, t.accounts, as_of)
    out = str(tmp_path / "high_volume")
    back = screening.write_screen_report(report, out, as_of, by=["band_floor"])
    month = os.path.join(out, f"as_of={as_of.isoformat()}")
    bands = {r["band_floor"] for r in report.select("band_floor").distinct().collect()}
    assert len(bands) >= 2
    assert {n for n in os.listdir(month) if n.startswith("band_floor=")} == {f"band_floor={b}" for b in bands}
    assert sorted(map(repr, back.collect())) == sorted(map(repr, report.collect()))

    lowest = min(bands)
    back = screening.write_screen_report(report.where(F.col("band_floor") == lowest), out, as_of, by=["band_floor"])
    assert {n for n in os.listdir(month) if n.startswith("band_floor=")} == {f"band_floor={lowest}"}
    assert {r["band_floor"] for r in back.collect()} == {lowest}


def test_a_rerun_without_rows_leaves_none(spark, tmp_path):
    rows = spark.createDataFrame([("007", 1), ("x", 2)], "source string, n int")
    keyed, feeds = str(tmp_path / "keyed"), str(tmp_path / "feeds")
    write_by_key(rows, keyed, ["source"])
    back = write_by_key(rows.where("false"), keyed, ["source"], ["x"])
    assert [tuple(r) for r in back.collect()] == [("007", 1)]
    replace_feed(rows, feeds, "source")
    assert [tuple(r) for r in replace_feed(rows.where("n = 1"), feeds, "source").collect()] == [("007", 1)]
    assert replace_feed(rows.where("false"), feeds, "source").count() == 0


def test_monthly_reports_rerun_without_hits(spark, root, tmp_path):
    as_of, out = screening.DEFAULT_AS_OF, str(tmp_path / "screens")
    screens = screening.monthly_screens(Tables(spark, root), as_of)
    assert screening.tag_screens(screening.write_monthly_reports(screens, out, as_of)).count() > 0
    none = {name: df.where("false") for name, df in screens.items()}
    assert screening.tag_screens(screening.write_monthly_reports(none, out, as_of)).count() == 0


def test_a_failed_rerun_keeps_the_report(spark, tmp_path):
    rows, out = spark.createDataFrame([(1,), (2,)], "n int"), str(tmp_path)
    write_report({"t": rows}, out)
    with pytest.raises(Exception, match="made to fail"):
        write_report({"t": rows.select(F.when(F.col("n") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("n")).cast("int").alias("n"))}, out)
    assert sorted(r["n"] for r in read_back(spark, os.path.join(out, "t")).collect()) == [1, 2]


def test_output_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = output_folder(spark, "r", "hdfs://store/raw")
    monkeypatch.chdir(tmp_path)
    assert output_folder(spark, "r", "hdfs://store/raw") == before
