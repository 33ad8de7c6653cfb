"""Cash operations: bank deposit reconciliation and collection checks.

Couriers empty the machines (cash collections) and the partner bank reports
each deposit on a shared sheet. Reconciliation cleans the sheet, drops lines
the bank marks as provisional or as journal and bank-draft entries, and
matches each deposit to a recent collection of the partner-bank machine group
on serial number and amount. Discrepancies are then checked by hand.

The other reports check the collections themselves: the cash customers put
into a machine between two collections, and how often machines are emptied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import (
    clean_deposit_amount,
    parse_slash_date,
    remove_text,
    starts_with_any,
    strip_trailing_repeats,
    terminal_serial,
    total_where,
)
from tellerscope.operators import best_site, once_per_tx
from tellerscope.session import output_folder
from tellerscope.sources import Tables, publish, write_by_key

PARTNER_GROUP = 15
RECENT_LIMIT = 5000
# Settle dates the registered reconciliation job matches: one working week.
DEFAULT_SETTLE_DATES = tuple(dt.date(2021, 1, d) for d in range(25, 30))

# Deposit notes that mark journal entries, bank drafts and reversals (case-sensitive).
EXCLUDED_NOTE_PREFIXES = ("J", "j", "BD", "-")
# Notes that say a deposit belongs to a later week's report.
DEFERRED_NOTE = "?"
DEFERRED_RECORD = "Part of a Later Week's Report"
# Notes that say the deposit was over or under the expected amount.
CHECK_NOTE_PREFIXES = ("over", "under")
CHECK_LABEL = "Double Check"
MISLABELED = "mislabeled "

MONEY = "decimal(28,2)"
_US_PER_HOUR = 3_600_000_000.0


# ---------------------------------------------------------------- collections


def group_collections(
    cash_collections: DataFrame, machines: DataFrame, machine_groups: DataFrame, group_id: int = PARTNER_GROUP
) -> DataFrame:
    """Positive collections at machines linked to ``group_id``, each once however often the link repeats."""
    linked = machine_groups.where(F.col("group_id") == group_id).select("machine_id")
    return (
        cash_collections.where(F.col("total") > 0)
        .join(linked, "machine_id", "left_semi")
        .join(machines.select("machine_id", "machine_number", "label"), "machine_id")
    )


def recent_group_collections(
    cash_collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = PARTNER_GROUP,
    recent_limit: int | None = None,
) -> DataFrame:
    """The newest ``recent_limit`` positive collections of the group (all when None).

    Ties on time go to the higher ``collection_id``. The collection record is
    the summary without its trailing empty-field boilerplate.
    """
    rows = group_collections(cash_collections, machines, machine_groups, group_id)
    if recent_limit is not None:
        rows = rows.orderBy(F.col("time").desc(), F.col("collection_id").desc()).limit(recent_limit)
    return rows.select(
        "collection_id", "machine_number", "time", "label", "total",
        strip_trailing_repeats("summary").alias("collection_record"),
    )


# ---------------------------------------------------------------- deposits


def _drop_reason():
    return (
        F.when(parse_slash_date("settle_date").isNull(), F.lit("bad_date"))
        .when(starts_with_any("provisional", ["P"]), F.lit("provisional"))
        .when(starts_with_any("notes", EXCLUDED_NOTE_PREFIXES), F.lit("notes"))
    )


def clean_bank_deposits(bank_deposits: DataFrame) -> DataFrame:
    """Typed deposit lines kept for matching; repeated lines stay repeated."""
    return bank_deposits.where(_drop_reason().isNull()).select(
        "sheet",
        parse_slash_date("settle_date").alias("settle_date"),
        terminal_serial("terminal").alias("terminal"),
        clean_deposit_amount("amount").alias("amount"),
        remove_text("notes", MISLABELED).alias("notes"),
        "bills_100", "bills_50", "bills_20", "bills_10", "bills_5",
    )


def dropped_bank_deposits(bank_deposits: DataFrame) -> DataFrame:
    """Quarantine: the lines reconciliation leaves out, each with the first rule that drops it."""
    return (
        bank_deposits.withColumn("reason", _drop_reason())
        .where(F.col("reason").isNotNull())
        .select("sheet", "settle_date", "terminal", "amount", "notes", "reason")
    )


def _with_match_counts(deposits: DataFrame, collections: DataFrame) -> DataFrame:
    counts = collections.groupBy(
        F.col("machine_number").alias("notes"), F.col("total").alias("amount")
    ).agg(F.count("*").alias("match_count"))
    return deposits.join(counts, ["notes", "amount"], "left").withColumn(
        "match_count", F.coalesce(F.col("match_count"), F.lit(0))
    )


def match_deposits(deposits: DataFrame, collections: DataFrame) -> DataFrame:
    """Left-match deposit lines to collections on amount = total and notes = serial.

    A line matching several collections gives one row per match, with
    ``match_count`` telling how many; a line with no match keeps one row with
    null collection fields.
    """
    right = collections.select(
        F.col("machine_number").alias("_serial"), F.col("total").alias("_total"),
        "collection_id", "collection_record",
    )
    joined = _with_match_counts(deposits, collections).join(
        right, (F.col("notes") == F.col("_serial")) & (F.col("amount") == F.col("_total")), "left"
    )
    return joined.select(
        "settle_date", "terminal", "amount", "notes", "bills_100", "bills_50", "bills_20", "bills_10", "bills_5",
        "collection_id",
        F.when(F.col("notes") == DEFERRED_NOTE, F.lit(DEFERRED_RECORD))
        .otherwise(F.col("collection_record"))
        .alias("collection_record"),
        F.when(starts_with_any("notes", CHECK_NOTE_PREFIXES), F.lit(CHECK_LABEL)).otherwise(F.lit("")).alias(
            "matching_note"
        ),
        "match_count",
    )


def reconcile_deposits(
    bank_deposits: DataFrame,
    cash_collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    settle_dates: Sequence[dt.date],
    group_id: int = PARTNER_GROUP,
    recent_limit: int | None = None,
) -> DataFrame:
    """Cleaned deposit lines of ``settle_dates`` matched to the group's recent collections."""
    deposits = clean_bank_deposits(bank_deposits).where(F.col("settle_date").isin(list(settle_dates)))
    collections = recent_group_collections(cash_collections, machines, machine_groups, group_id, recent_limit)
    return match_deposits(deposits, collections)


def write_reconciliation(matched: DataFrame, root: str, settle_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """One output per settle date, replacing those of ``settle_dates`` (if not given, those with lines).

    Returns every settle date's output under ``root`` as read back.
    """
    return write_by_key(matched, root, ["settle_date"], settle_dates)


def deposit_match_counts(
    bank_deposits: DataFrame,
    cash_collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = PARTNER_GROUP,
    recent_limit: int | None = None,
) -> DataFrame:
    """Per settle date: lines with no, one or several matches, deferred and to-check lines."""
    collections = recent_group_collections(cash_collections, machines, machine_groups, group_id, recent_limit)
    lines = _with_match_counts(clean_bank_deposits(bank_deposits), collections)
    n = F.col("match_count")
    return lines.groupBy("settle_date").agg(
        F.count("*").alias("lines"),
        F.count_if(n == 0).alias("unmatched"),
        F.count_if(n == 1).alias("single"),
        F.count_if(n >= 2).alias("several"),
        F.count_if(F.col("notes") == DEFERRED_NOTE).alias("deferred"),
        F.count_if(starts_with_any("notes", CHECK_NOTE_PREFIXES)).alias("double_check"),
    )


def unmatched_collections(
    bank_deposits: DataFrame,
    cash_collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = PARTNER_GROUP,
) -> DataFrame:
    """Positive collections of the group that no cleaned deposit line matches."""
    collections = recent_group_collections(cash_collections, machines, machine_groups, group_id, None)
    deposits = clean_bank_deposits(bank_deposits).select(
        F.col("notes").alias("machine_number"), F.col("amount").alias("total")
    )
    return collections.join(deposits, ["machine_number", "total"], "left_anti").select(
        "collection_id", "machine_number", "time", "total"
    )


# ---------------------------------------------------------------- collections vs cash in


def _with_previous(cash_collections: DataFrame) -> DataFrame:
    w = Window.partitionBy("machine_id").orderBy("time", "collection_id")
    return cash_collections.withColumn("previous_time", F.lag("time").over(w))


def machine_cash_reconciliation(cash_collections: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per collection: completed buys at its machine since the previous collection.

    This is a range join (each buy belongs to the collection interval that
    contains it). Collection intervals are cut into days and equi-joined with
    the buys on (machine, day), then the exact bounds are applied, so the
    busiest machine's buys spread over many join keys instead of one.
    """
    collections = _with_previous(cash_collections)
    completed = transactions.where((F.col("tx_type") == 0) & (F.col("status") == 1))
    buys = once_per_tx(completed.select("tx_id", "machine_id", "server_time", "cash")).withColumn("day", F.to_date("server_time"))
    # Re-sent copies do not change the first day, so it needs no de-duplicated rows.
    first_buy = completed.groupBy("machine_id").agg(F.to_date(F.min("server_time")).alias("_first_day"))
    spans = (
        collections.select("collection_id", "machine_id", "time", "previous_time")
        .join(first_buy, "machine_id")
        .withColumn("_lo", F.coalesce(F.to_date("previous_time"), F.col("_first_day")))
        .withColumn("_hi", F.to_date("time"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            "collection_id", "machine_id", "time", "previous_time",
            F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day"),
        )
    )
    inside = (F.col("server_time") <= F.col("time")) & (
        F.col("previous_time").isNull() | (F.col("server_time") > F.col("previous_time"))
    )
    sums = (
        spans.join(buys, ["machine_id", "day"])
        .where(inside)
        .groupBy("collection_id")
        .agg(F.sum("cash").alias("_cash"), F.count("*").alias("_n"))
    )
    return collections.join(sums, "collection_id", "left").select(
        "collection_id", "machine_id", "time", "previous_time", "total",
        F.coalesce(F.col("_cash"), F.lit(0)).cast(MONEY).alias("cash_in"),
        (F.col("total") - F.coalesce(F.col("_cash"), F.lit(0)).cast(MONEY)).alias("difference"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("transactions"),
    )


def collection_intervals(cash_collections: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine: collections, first and last, mean and largest gap in hours."""
    gaps = _with_previous(cash_collections).withColumn(
        "_gap", F.timestamp_diff("MICROSECOND", F.col("previous_time"), F.col("time")) / F.lit(_US_PER_HOUR)
    )
    per_machine = gaps.groupBy("machine_id").agg(
        F.count("*").alias("collections"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.avg("_gap").alias("mean_hours"),
        F.max("_gap").alias("max_hours"),
    )
    return per_machine.join(machines.select("machine_id", "machine_number"), "machine_id", "left").select(
        "machine_id", "machine_number", "collections", "first_time", "last_time", "mean_hours", "max_hours"
    )


def machine_daily_cash(transactions: DataFrame, machines: DataFrame) -> DataFrame:
    """Cash in and out per machine and day over completed transactions.

    Aggregated with map-side partial sums, so the busiest machine is summed
    in every task before its few partial rows are shuffled.
    """
    kind = F.col("tx_type")
    cash = F.col("cash")

    def total(cond):
        return total_where(cond, cash, MONEY)

    daily = (
        once_per_tx(transactions.where(F.col("status") == 1).select("tx_id", "machine_id", "server_time", "tx_type", "cash"))
        .groupBy("machine_id", F.to_date("server_time").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            total(kind == 0).alias("cash_in"),
            total(kind.isin(1, 2)).alias("cash_out"),
            total(kind.isNull() | ~kind.isin(0, 1, 2)).alias("other_cash"),
        )
    )
    return daily.join(machines.select("machine_id", "machine_number"), "machine_id", "left").select(
        "machine_id", "day", "machine_number", "transactions", "cash_in", "cash_out", "other_cash"
    )


def machine_best_address(machines: DataFrame, transactions: DataFrame, sites: DataFrame) -> DataFrame:
    """One reportable address per machine, preferring sites with a valid contact address."""
    chosen = best_site(machines, transactions, sites)
    return (
        chosen.join(machines.select("machine_id", "machine_number"), "machine_id")
        .join(sites.select("site_id", "street", "city", "state", "zip"), "site_id")
        .select("machine_number", "site_id", "priority", "street", "city", "state", "zip")
    )


# ---------------------------------------------------------------- jobs


def recent_group_collections_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recent_group_collections(t.cash_collections, t.machines, t.machine_groups, recent_limit=RECENT_LIMIT)


def clean_bank_deposits_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines left out, each with its reason, and return those kept."""
    deposits = Tables(spark, root).bank_deposits
    publish(dropped_bank_deposits(deposits), output_folder(spark, "bank_deposit_quarantine", root))
    return clean_bank_deposits(deposits)


def dropped_bank_deposits_job(spark: SparkSession, root: str) -> DataFrame:
    return dropped_bank_deposits(Tables(spark, root).bank_deposits)


def reconcile_deposits_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the default settle dates, write one output per date, and return those dates as written."""
    t = Tables(spark, root)
    matched = reconcile_deposits(t.bank_deposits, t.cash_collections, t.machines, t.machine_groups, DEFAULT_SETTLE_DATES, recent_limit=RECENT_LIMIT)
    written = write_reconciliation(matched, output_folder(spark, "reconcile_deposits", root), DEFAULT_SETTLE_DATES)
    return written.where(F.col("settle_date").isin(list(DEFAULT_SETTLE_DATES)))


def deposit_match_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return deposit_match_counts(t.bank_deposits, t.cash_collections, t.machines, t.machine_groups)


def unmatched_collections_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmatched_collections(t.bank_deposits, t.cash_collections, t.machines, t.machine_groups)


def machine_cash_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return machine_cash_reconciliation(t.cash_collections, t.transactions)


def collection_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collection_intervals(t.cash_collections, t.machines)


def machine_daily_cash_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return machine_daily_cash(t.transactions, t.machines)


def machine_best_address_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return machine_best_address(t.machines, t.transactions, t.sites)


# ---------------------------------------------------------------- reference SQL (DuckDB)

GROUP_COLLECTIONS = """
grp AS (
    SELECT c.collection_id, m.machine_number, c.time, m.label, c.total,
           regexp_replace(c.summary,
               '(, dispenser_reject = \\{\\}, recycler_missing = \\{\\}, recycler_unknown = \\{\\})+$', '')
               AS collection_record
    FROM cash_collections c JOIN machines m USING (machine_id)
    WHERE c.total > 0 AND c.machine_id IN (SELECT machine_id FROM machine_groups WHERE group_id = 15)
)"""

RECENT_GROUP_COLLECTIONS_SQL = f"""
WITH {GROUP_COLLECTIONS}
SELECT * FROM grp ORDER BY time DESC, collection_id DESC LIMIT 5000
"""

DEPOSIT_RULES = """
rules AS (
    SELECT *,
      CASE WHEN NOT regexp_matches(settle_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                OR try_strptime(settle_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
           WHEN starts_with(provisional, 'P') THEN 'provisional'
           WHEN starts_with(notes, 'J') OR starts_with(notes, 'j') OR starts_with(notes, 'BD')
                OR starts_with(notes, '-') THEN 'notes' END AS reason
    FROM bank_deposits
),
clean AS (
    SELECT sheet, CAST(strptime(settle_date, '%m/%d/%Y') AS DATE) AS settle_date,
           regexp_extract(terminal, 'BT.{6}') AS terminal_raw,
           TRY_CAST(replace(ltrim(amount, '$ -'), ',', '') AS DECIMAL(18,2)) AS amount,
           replace(notes, 'mislabeled ', '') AS notes,
           bills_100, bills_50, bills_20, bills_10, bills_5
    FROM rules WHERE reason IS NULL
)"""

CLEAN_BANK_DEPOSITS_SQL = f"""
WITH {DEPOSIT_RULES}
SELECT sheet, settle_date, nullif(terminal_raw, '') AS terminal, amount, notes,
       bills_100, bills_50, bills_20, bills_10, bills_5
FROM clean
"""

DROPPED_BANK_DEPOSITS_SQL = f"""
WITH {DEPOSIT_RULES}
SELECT sheet, settle_date, terminal, amount, notes, reason FROM rules WHERE reason IS NOT NULL
"""

_MATCHED = f"""
{DEPOSIT_RULES}, {GROUP_COLLECTIONS},
coll AS ({{collections}}),
counts AS (SELECT machine_number, total, count(*) AS n FROM coll GROUP BY 1, 2),
lines AS (
    SELECT d.*, nullif(d.terminal_raw, '') AS terminal, coalesce(k.n, 0) AS match_count
    FROM clean d LEFT JOIN counts k ON k.machine_number = d.notes AND k.total = d.amount
)"""

RECONCILE_DEPOSITS_SQL = "WITH " + _MATCHED.replace(
    "{collections}", "SELECT * FROM grp ORDER BY time DESC, collection_id DESC LIMIT 5000"
) + """
SELECT l.settle_date, l.terminal, l.amount, l.notes, l.bills_100, l.bills_50, l.bills_20, l.bills_10, l.bills_5,
       c.collection_id,
       CASE WHEN l.notes = '?' THEN 'Part of a Later Week''s Report' ELSE c.collection_record END AS collection_record,
       CASE WHEN starts_with(l.notes, 'over') OR starts_with(l.notes, 'under') THEN 'Double Check' ELSE '' END
           AS matching_note,
       l.match_count
FROM lines l LEFT JOIN coll c ON c.machine_number = l.notes AND c.total = l.amount
WHERE l.settle_date BETWEEN DATE '2021-01-25' AND DATE '2021-01-29'
"""

DEPOSIT_MATCH_COUNTS_SQL = "WITH " + _MATCHED.replace("{collections}", "SELECT * FROM grp") + """
SELECT settle_date, count(*) AS lines,
       count(*) FILTER (WHERE match_count = 0) AS unmatched,
       count(*) FILTER (WHERE match_count = 1) AS single,
       count(*) FILTER (WHERE match_count >= 2) AS several,
       count(*) FILTER (WHERE notes = '?') AS deferred,
       count(*) FILTER (WHERE starts_with(notes, 'over') OR starts_with(notes, 'under')) AS double_check
FROM lines GROUP BY settle_date
"""

UNMATCHED_COLLECTIONS_SQL = f"""
WITH {DEPOSIT_RULES}, {GROUP_COLLECTIONS}
SELECT g.collection_id, g.machine_number, g.time, g.total FROM grp g
WHERE NOT EXISTS (SELECT 1 FROM clean d WHERE d.notes = g.machine_number AND d.amount = g.total)
"""

MACHINE_CASH_RECONCILIATION_SQL = """
WITH c AS (
    SELECT *, lag(time) OVER (PARTITION BY machine_id ORDER BY time, collection_id) AS previous_time
    FROM cash_collections
),
buys AS (SELECT DISTINCT tx_id, machine_id, server_time, cash FROM atm_transactions WHERE tx_type = 0 AND status = 1),
s AS (
    SELECT c.collection_id, sum(b.cash) AS cash, count(*) AS n
    FROM c JOIN buys b ON b.machine_id = c.machine_id AND b.server_time <= c.time
         AND (c.previous_time IS NULL OR b.server_time > c.previous_time)
    GROUP BY 1
)
SELECT c.collection_id, c.machine_id, c.time, c.previous_time, c.total,
       CAST(coalesce(s.cash, 0) AS DECIMAL(28,2)) AS cash_in,
       CAST(c.total - coalesce(s.cash, 0) AS DECIMAL(29,2)) AS difference,
       coalesce(s.n, 0) AS transactions
FROM c LEFT JOIN s USING (collection_id)
"""

COLLECTION_INTERVALS_SQL = """
WITH g AS (
    SELECT *, (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY machine_id ORDER BY time, collection_id)))
              / 3.6e9 AS gap
    FROM cash_collections
),
p AS (
    SELECT machine_id, count(*) AS collections, min(time) AS first_time, max(time) AS last_time,
           avg(gap) AS mean_hours, max(gap) AS max_hours
    FROM g GROUP BY 1
)
SELECT p.machine_id, m.machine_number, p.collections, p.first_time, p.last_time, p.mean_hours, p.max_hours
FROM p LEFT JOIN machines m USING (machine_id)
"""

MACHINE_DAILY_CASH_SQL = """
WITH t AS (SELECT DISTINCT * FROM atm_transactions WHERE status = 1),
d AS (
    SELECT machine_id, CAST(server_time AS DATE) AS day, count(*) AS transactions,
           CAST(coalesce(sum(cash) FILTER (WHERE tx_type = 0), 0) AS DECIMAL(28,2)) AS cash_in,
           CAST(coalesce(sum(cash) FILTER (WHERE tx_type IN (1, 2)), 0) AS DECIMAL(28,2)) AS cash_out,
           CAST(coalesce(sum(cash) FILTER (WHERE tx_type IS NULL OR tx_type NOT IN (0, 1, 2)), 0) AS DECIMAL(28,2))
               AS other_cash
    FROM t GROUP BY 1, 2
)
SELECT d.machine_id, d.day, m.machine_number, d.transactions, d.cash_in, d.cash_out, d.other_cash
FROM d LEFT JOIN machines m USING (machine_id)
"""

MACHINE_BEST_ADDRESS_SQL = """
WITH used AS (
    SELECT DISTINCT t.machine_id, s.site_id,
           s.contact_address IS NOT NULL AND s.contact_address NOT IN ('', 'N/A', '123 Main St.') AS valid
    FROM atm_transactions t JOIN sites s ON s.site_id = t.site_id
    WHERE t.machine_id IN (SELECT machine_id FROM machines)
),
pick AS (
    SELECT machine_id, coalesce(min(site_id) FILTER (WHERE valid), min(site_id)) AS site_id,
           CASE WHEN bool_or(valid) THEN 1 ELSE 2 END AS priority
    FROM used GROUP BY 1
)
SELECT m.machine_number, p.site_id, p.priority, s.street, s.city, s.state, s.zip
FROM pick p JOIN machines m USING (machine_id) JOIN sites s ON s.site_id = p.site_id
"""
