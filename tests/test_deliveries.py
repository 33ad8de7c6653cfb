"""A drop folder of raw files, made up for the test, taken to control totals."""

import datetime as dt
from decimal import Decimal

from tellerscope.plans.deliveries import control_totals
from tellerscope.sources.sheets import EXPORT_HEADERS, REVIEW_SHEET_HEADERS, scan_exports, scan_headed_sheet, scan_positional_sheet

PREAMBLE = [f"line {k}" for k in range(8)]


def put(folder, lines: list[str]) -> None:
    folder.mkdir(parents=True)
    (folder / "data.csv").write_text("\n".join(lines) + "\n")


def test_control_totals_of_files(spark, tmp_path):
    """Columns in another order, quotes and commas in cells, a date given once, and lines that no report uses."""
    names = list(EXPORT_HEADERS)
    one = {"DATE TIME": '"Mar 5, 2021, 3:04 PM"', "ENTITY NAME": '"The ""Coin"" Shop, Inc."', "ADDR. AMOUNT": "1.5"}
    lines = [one, {"ADDR. AMOUNT": "0.25"}, {"ADDR. AMOUNT": "none"}]
    for file, order in {"north_raw_1.csv": names, "2021": names[::-1]}.items():
        put(tmp_path / "exports" / f"file_name={file}", [*PREAMBLE, ",".join(order), *(",".join(x.get(name, "") for name in order) for x in lines)])
    deposit = ["BT000001", "here", "01/25/2021", "1/24/2021", '"$1,200.00"', '"a ""b"", c"', *[""] * 10]
    held_back = [*deposit[:5], "J entry", *[""] * 10]
    put(tmp_path / "deposits" / "sheet=January", [",".join(f"h{k}" for k in range(16)), *[",".join(deposit)] * 2, ",".join(held_back)])
    header = ["review_date", "public_id", "notes", *REVIEW_SHEET_HEADERS]
    row = {"review_date": "01/05/2021", "public_id": "P1", "Rejected?": "Yes", "Primary Reason": " Scam", "Tx amount (current month)": "-$2.50"}
    put(tmp_path / "reviews" / "sheet=01", [",".join(header), ",".join(row.get(x, "") for x in header), ",".join((row | {"Rejected?": "No"}).get(x, "") for x in header)])

    exports = scan_exports(spark, [str(tmp_path / "exports")])
    assert {r["entity_name"] for r in exports.collect()} == {'The "Coin" Shop, Inc.', None}
    found = control_totals(exports, scan_positional_sheet(spark, str(tmp_path / "deposits")), scan_headed_sheet(spark, str(tmp_path / "reviews"), REVIEW_SHEET_HEADERS))
    day = str(dt.date(2021, 3, 5))
    assert {tuple(r) for r in found.collect()} == {
        ("volume", "north_raw_1.csv", day, 3, Decimal("1.75")), ("volume", "2021", day, 3, Decimal("1.75")),
        ("deposits", "January", "2021-01-25", 2, Decimal(2400)), ("kpi", "01", " Scam", 1, Decimal("-2.5")),
    }
