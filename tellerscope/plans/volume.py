"""Bitcoin volume: the operator's own daily series against competitors'.

Competitors' transfers come from blockchain-tracker exports: one file per
competitor, newest first, where a transfer's date appears only on its first
line. The lines are typed (date filled down within each file, day parsed,
amount read), optionally stripped of operator-owned addresses, and summed per
day with gap days as zero. The internal series sums completed Bitcoin buys
and withdrawals per UTC day. Dashboards receive, for each competitor, the
internal series stacked on that competitor's series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import exclude_keeping_nulls, in_date_range, parse_export_day, utc_day
from tellerscope.operators import forward_fill, once_per_tx, resample_daily
from tellerscope.schemas import CRYPTO
from tellerscope.session import output_folder
from tellerscope.sources import Tables, replace_feed

DEFAULT_AS_OF = dt.date(2021, 3, 31)
DEFAULT_START = dt.date(2021, 1, 1)
SERIES = "decimal(30,8)"
INTERNAL_SOURCE = "internal"


# ---------------------------------------------------------------- competitors


def parse_competitor_exports(exports: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Typed export lines: filled date, parsed day and amount, before any exclusion.

    The fill runs per file in line order and is split-safe: it does not depend
    on how the files were cut into partitions.
    """
    filled = forward_fill(
        exports.select("source", "file_name", "line_no", "date_time", "sent_to", "addr_amount"),
        "date_time",
        ["file_name"],
        "line_no",
        "date_time_filled",
        chunk_rows=chunk_rows,
    )
    return filled.select(
        "source", "file_name", "line_no", "date_time_filled",
        parse_export_day("date_time_filled").alias("day"),
        "sent_to",
        F.col("addr_amount").try_cast(CRYPTO).alias("amount"),
    )


def competitor_daily_volume(
    exports: DataFrame, excluded_addresses: Sequence[str] = (), chunk_rows: int = 100_000
) -> DataFrame:
    """Daily amount each competitor sent, gap days zero-filled.

    Lines to an excluded address are dropped only after the dates are filled,
    so a dropped line still passes its date on; lines to no address are kept.
    """
    lines = parse_competitor_exports(exports, chunk_rows)
    lines = lines.where(exclude_keeping_nulls("sent_to", excluded_addresses) & F.col("day").isNotNull())
    return resample_daily(lines, ["source"], "day", "amount", zero=F.lit(0).cast(SERIES)).select(
        "source", "day", F.col("amount").cast(SERIES).alias("amount")
    )


# ---------------------------------------------------------------- internal


def internal_daily_volume(
    transactions: DataFrame,
    as_of: dt.date,
    start: dt.date = DEFAULT_START,
    coin: str = "BTC",
    source_tz: str = "UTC",
) -> DataFrame:
    """The operator's completed buys and withdrawals of ``coin`` per UTC day, gap days zero-filled.

    The date range applies to the stored local time; the day reported is the
    UTC date of that time read in ``source_tz``.
    """
    rows = once_per_tx(
        transactions.where(
            F.col("tx_type").isin(0, 2)
            & (F.col("status") == 1)
            & (F.col("coin") == coin)
            & in_date_range("server_time", start, as_of)
        ).select("tx_id", "server_time", "crypto")
    ).withColumn("day", utc_day("server_time", source_tz))
    return resample_daily(rows, [], "day", "crypto", zero=F.lit(0).cast(SERIES)).select(
        "day", F.col("amount").cast(SERIES).alias("amount")
    )


# ---------------------------------------------------------------- comparisons


def volume_comparison(internal: DataFrame, competitors: DataFrame) -> DataFrame:
    """For each competitor, the internal series stacked on that competitor's series.

    A stacking, not a join: a day in both gives two rows. The internal series
    is repeated per competitor by exploding the list of competitor codes (a
    scalar subquery over the small set of tracked competitors).
    """
    sources = competitors.select(F.array_sort(F.collect_set("source"))).scalar()
    inside = internal.select(
        F.explode(sources).alias("source"),
        "day",
        F.col("amount").alias("internal_amount"),
        F.lit(None).cast(SERIES).alias("competitor_amount"),
    )
    outside = competitors.select(
        "source", "day", F.lit(None).cast(SERIES).alias("internal_amount"),
        F.col("amount").alias("competitor_amount"),
    )
    return inside.unionByName(outside)


def refresh_competitor_feeds(comparison: DataFrame, root: str) -> DataFrame:
    """Rewrite each competitor's feed folder and return all feeds as read back."""
    return replace_feed(comparison, root, "source")


def market_share_daily(internal: DataFrame, competitors: DataFrame) -> DataFrame:
    """Daily share of the operator's volume in its own plus all competitors' volume."""
    others = competitors.groupBy("day").agg(F.sum("amount").alias("_competitors"))
    joined = internal.select("day", F.col("amount").alias("_internal")).join(others, "day", "full")
    inside = F.coalesce(F.col("_internal"), F.lit(0).cast(SERIES)).cast(SERIES)
    outside = F.coalesce(F.col("_competitors"), F.lit(0)).cast("decimal(38,8)")
    both = inside.cast("double") + outside.cast("double")
    return joined.select(
        "day",
        inside.alias("internal"),
        outside.alias("competitors"),
        F.when((inside == 0) & (outside == 0), F.lit(None).cast("double"))
        .otherwise(inside.cast("double") / both)
        .alias("share"),
    )


def rolling_7day_volume(internal: DataFrame, competitors: DataFrame) -> DataFrame:
    """Seven-day trailing sums of the internal and every competitor series."""
    series = internal.select(F.lit(INTERNAL_SOURCE).alias("source"), "day", "amount").unionByName(
        competitors.select("source", "day", "amount")
    )
    day_no = F.unix_date("day")
    w = Window.partitionBy("source").orderBy(day_no).rangeBetween(-6, 0)
    return series.select(
        "source", "day", "amount", F.sum("amount").over(w).cast("decimal(38,8)").alias("amount_7d")
    )


def mutual_wallets(transactions: DataFrame, exports: DataFrame) -> DataFrame:
    """Wallets that receive both from the operator's machines and from a competitor."""
    internal = (
        once_per_tx(transactions.where(F.col("wallet").isNotNull()).select("tx_id", "account_id", "wallet", "crypto"))
        .groupBy("wallet")
        .agg(
            F.count("*").alias("internal_transactions"),
            F.count_distinct("account_id").alias("internal_accounts"),
            F.sum("crypto").cast(SERIES).alias("internal_crypto"),
        )
    )
    outside = (
        exports.where(F.col("sent_to").isNotNull())
        .groupBy(F.col("sent_to").alias("wallet"), "source")
        .agg(
            F.count("*").alias("competitor_lines"),
            F.sum(F.col("addr_amount").try_cast(CRYPTO)).cast(SERIES).alias("competitor_amount"),
        )
    )
    return internal.join(outside, "wallet").select(
        "wallet", "source", "internal_transactions", "internal_accounts", "internal_crypto",
        "competitor_lines", "competitor_amount",
    )


# ---------------------------------------------------------------- jobs


def _series(t: Tables) -> tuple[DataFrame, DataFrame]:
    return internal_daily_volume(t.transactions, DEFAULT_AS_OF), competitor_daily_volume(t.competitor_exports)


def parse_competitor_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_competitor_exports(Tables(spark, root).competitor_exports)


def competitor_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return competitor_daily_volume(Tables(spark, root).competitor_exports)


def internal_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return internal_daily_volume(Tables(spark, root).transactions, DEFAULT_AS_OF)


def volume_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_comparison(*_series(Tables(spark, root)))


def competitor_feed_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "competitor_feeds", root)
    return refresh_competitor_feeds(volume_comparison(*_series(Tables(spark, root))), out)


def market_share_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return market_share_daily(*_series(Tables(spark, root)))


def rolling_7day_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_volume(*_series(Tables(spark, root)))


def mutual_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mutual_wallets(t.transactions, t.competitor_exports)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Internal series for 2021-01-01 to DEFAULT_AS_OF = 2021-03-31, in UTC.

PARSE_COMPETITOR_EXPORTS_SQL = """
WITH f AS (
    SELECT *, last_value(date_time IGNORE NULLS) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS date_time_filled
    FROM competitor_exports
)
SELECT source, file_name, line_no, date_time_filled,
       CAST(try_strptime(rtrim(replace(left(date_time_filled, 13), ',', '')), '%b %d %Y') AS DATE) AS day,
       sent_to, TRY_CAST(addr_amount AS DECIMAL(20,8)) AS amount
FROM f
"""

_COMPETITOR_DAILY = f"""
lines AS ({PARSE_COMPETITOR_EXPORTS_SQL}),
cdaily AS (SELECT source, day, sum(amount) AS amount FROM lines WHERE day IS NOT NULL GROUP BY 1, 2),
cbounds AS (SELECT source, min(day) AS lo, max(day) AS hi FROM cdaily GROUP BY 1),
cgrid AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM cbounds),
competitors AS (
    SELECT g.source, g.day, CAST(coalesce(d.amount, 0) AS DECIMAL(30,8)) AS amount
    FROM cgrid g LEFT JOIN cdaily d USING (source, day)
)"""

_INTERNAL_DAILY = """
itx AS (
    SELECT DISTINCT tx_id, server_time, crypto FROM atm_transactions
    WHERE tx_type IN (0, 2) AND status = 1 AND coin = 'BTC'
      AND CAST(server_time AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
),
idaily AS (SELECT CAST(server_time AS DATE) AS day, sum(crypto) AS amount FROM itx GROUP BY 1),
igrid AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM idaily
),
internal AS (
    SELECT g.day, CAST(coalesce(d.amount, 0) AS DECIMAL(30,8)) AS amount FROM igrid g LEFT JOIN idaily d USING (day)
)"""

COMPETITOR_DAILY_VOLUME_SQL = f"WITH {_COMPETITOR_DAILY} SELECT source, day, amount FROM competitors"

INTERNAL_DAILY_VOLUME_SQL = f"WITH {_INTERNAL_DAILY} SELECT day, amount FROM internal"

VOLUME_COMPARISON_SQL = f"""
WITH {_COMPETITOR_DAILY}, {_INTERNAL_DAILY}
SELECT s.source, i.day, i.amount AS internal_amount, CAST(NULL AS DECIMAL(30,8)) AS competitor_amount
FROM (SELECT DISTINCT source FROM competitors) s, internal i
UNION ALL
SELECT source, day, NULL, amount FROM competitors
"""

COMPETITOR_FEED_REFRESH_SQL = VOLUME_COMPARISON_SQL

MARKET_SHARE_DAILY_SQL = f"""
WITH {_COMPETITOR_DAILY}, {_INTERNAL_DAILY},
o AS (SELECT day, sum(amount) AS amount FROM competitors GROUP BY 1),
j AS (
    SELECT coalesce(i.day, o.day) AS day,
           CAST(coalesce(i.amount, 0) AS DECIMAL(30,8)) AS internal,
           CAST(coalesce(o.amount, 0) AS DECIMAL(38,8)) AS competitors
    FROM internal i FULL JOIN o ON o.day = i.day
)
SELECT day, internal, competitors,
       CASE WHEN internal = 0 AND competitors = 0 THEN NULL
            ELSE CAST(internal AS DOUBLE) / (CAST(internal AS DOUBLE) + CAST(competitors AS DOUBLE)) END AS share
FROM j
"""

ROLLING_7DAY_VOLUME_SQL = f"""
WITH {_COMPETITOR_DAILY}, {_INTERNAL_DAILY},
s AS (SELECT 'internal' AS source, day, amount FROM internal UNION ALL SELECT source, day, amount FROM competitors)
SELECT source, day, amount,
       CAST(sum(amount) OVER (PARTITION BY source ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,8)) AS amount_7d
FROM s
"""

MUTUAL_WALLETS_SQL = """
WITH i AS (
    SELECT wallet, count(*) AS internal_transactions, count(DISTINCT account_id) AS internal_accounts,
           CAST(sum(crypto) AS DECIMAL(30,8)) AS internal_crypto
    FROM (SELECT DISTINCT * FROM atm_transactions) WHERE wallet IS NOT NULL GROUP BY 1
),
o AS (
    SELECT sent_to AS wallet, source, count(*) AS competitor_lines,
           CAST(sum(TRY_CAST(addr_amount AS DECIMAL(20,8))) AS DECIMAL(30,8)) AS competitor_amount
    FROM competitor_exports WHERE sent_to IS NOT NULL GROUP BY 1, 2
)
SELECT i.wallet, o.source, i.internal_transactions, i.internal_accounts, i.internal_crypto,
       o.competitor_lines, o.competitor_amount
FROM i JOIN o USING (wallet)
"""
