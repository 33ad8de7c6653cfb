"""Finished reports from a drop folder of raw files.

The folder holds the month's deliveries as they come: trackers' exports of the
competitors' transfers in ``exports``, the bank's deposit tabs in ``deposits``
and the compliance team's review tabs in ``reviews``. One run takes them to the
volume comparison feeds, the deposit reconciliations and the KPI reports, and
adds control totals per file, which show that no file was lost or cut short.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerscope.plans.reconciliation import PARTNER_GROUP, clean_bank_deposits, match_deposits, recent_group_collections
from tellerscope.plans.review import clean_review_sheet, rejection_kpis_by_sheet
from tellerscope.plans.volume import competitor_daily_volume, internal_daily_volume, parse_competitor_exports, refresh_competitor_feeds, volume_comparison
from tellerscope.schemas import REVIEW_LOG
from tellerscope.sources import Tables, publish
from tellerscope.sources.sheets import REVIEW_SHEET_HEADERS, scan_exports, scan_headed_sheet, scan_positional_sheet


def _used_lines(rows: DataFrame, report: str, file: str, item: Column, amount: str) -> DataFrame:
    return (
        rows.groupBy(F.lit(report).alias("report"), F.col(file).alias("file"), item.cast("string").alias("item"))
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,8)").alias("amount"))
    )


def control_totals(exports: DataFrame, deposits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines that each report uses from each file, and their amount, by day or by rejection reason.

    Repeated lines count as often as they occur, and a missing amount adds nothing.
    """
    volume = _used_lines(parse_competitor_exports(exports).where("day is not null"), "volume", "file_name", F.col("day"), "amount")
    settled = _used_lines(clean_bank_deposits(deposits), "deposits", "sheet", F.col("settle_date"), "amount")
    rejected = _used_lines(clean_review_sheet(reviews).where("rejected"), "kpi", "sheet", F.col("reason"), "month_amount")
    return volume.unionByName(settled).unionByName(rejected)


def reports_from_files(t: Tables, folder: str, out: str, as_of: dt.date, group_id: int = PARTNER_GROUP) -> DataFrame:
    """Write all three reports of the files in ``folder`` under ``out`` and return the control totals.

    Each report replaces its earlier run as a whole: a feed per competitor, a
    reconciliation per settle date and a KPI report per review tab. ``t`` gives
    the operator's own transactions, collections and machines.
    """
    spark = t.spark
    exports = scan_exports(spark, [os.path.join(folder, "exports")])
    deposits = scan_positional_sheet(spark, os.path.join(folder, "deposits"))
    reviews = scan_headed_sheet(spark, os.path.join(folder, "reviews"), REVIEW_SHEET_HEADERS, expected=REVIEW_LOG.names)
    internal = internal_daily_volume(t.transactions, as_of)
    refresh_competitor_feeds(volume_comparison(internal, competitor_daily_volume(exports)), os.path.join(out, "volume"))
    collections = recent_group_collections(t.cash_collections, t.machines, t.machine_groups, group_id)
    publish(match_deposits(clean_bank_deposits(deposits), collections), os.path.join(out, "deposits"), by=["settle_date"])
    publish(rejection_kpis_by_sheet(reviews), os.path.join(out, "kpi"), by=["sheet"])
    return publish(control_totals(exports, deposits, reviews), os.path.join(out, "control_totals"))
