"""Settlement, persons and ordered sheets against DuckDB SQL, and cases built by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerscope.operators.ranking import first_of_each, with_rank
from tellerscope.plans import cash_position, follow_ups, outcomes, persons, same_person, screened_cases, settlement, sheets, state_returns
from tests.compare import assert_same

CASES = [
    (settlement.deposit_discrepancies_job, settlement.DEPOSIT_DISCREPANCIES_SQL),
    (persons.currency_transaction_reports_job, persons.CURRENCY_TRANSACTION_REPORTS_SQL),
    (persons.returning_rejected_customers_job, persons.RETURNING_REJECTED_CUSTOMERS_SQL),
    (outcomes.screening_outcomes_job, outcomes.SCREENING_OUTCOMES_SQL),
    (sheets.shared_wallet_sheet_job, sheets.SHARED_WALLET_SHEET_SQL),
    (sheets.case_transaction_sheet_job, sheets.CASE_TRANSACTION_SHEET_SQL),
    (state_returns.state_volume_report_job, state_returns.STATE_VOLUME_REPORT_SQL),
    (follow_ups.continuing_activity_reviews_job, follow_ups.CONTINUING_ACTIVITY_REVIEWS_SQL),
    (cash_position.daily_cash_position_job, cash_position.DAILY_CASH_POSITION_SQL),
    (screened_cases.screens_to_case_files_job, screened_cases.SCREENS_TO_CASE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_ranks_do_not_depend_on_the_partitions(spark):
    """One key holds most rows; equal rows may take each other's place."""
    rows = [("a" if k % 4 else f"k{k}", k % 97) for k in range(3000)]
    df = spark.createDataFrame(rows, "name string, n long").repartition(7)
    found = [tuple(r) for r in with_rank(df, [F.col("name"), F.desc("n")]).orderBy("rank").collect()]
    assert found == [(*row, k + 1) for k, row in enumerate(sorted(rows, key=lambda x: (x[0], -x[1])))]
    marked = [tuple(r) for r in first_of_each(with_rank(df, [F.col("name"), F.desc("n")]), ["n"]).orderBy("rank").collect()]
    seen = set()
    for _, _, n, is_first in marked:
        assert is_first == (n not in seen)
        seen.add(n)
    assert with_rank(df.where("n < 0"), [F.col("n")]).collect() == []


def day(number: int) -> dt.date:
    return dt.date(2021, 1, number)


def test_each_collection_settles_one_deposit(spark):
    """Bank lines and collections made up for the test."""
    columns = ["sheet", "terminal", "settle_date", "amount", "notes", "provisional", *(f"bills_{x}" for x in (100, 50, 20, 10, 5))]
    lines = [("BT000001", 5, "$100.00", "BT000001"), ("BT000001", 4, "$100.00", "BT000001"), ("BT000001", 9, "$70.00", "over"), ("BT000001", 2, "$70.00", "over"), ("none", 9, "$1.00", "")]
    deposits = spark.createDataFrame([("tab", terminal, f"01/{d:02}/2021", amount, notes, "", *[""] * 5) for terminal, d, amount, notes in lines], columns)
    collections = spark.createDataFrame(
        [(1, 7, dt.datetime(2021, 1, 3), Decimal(100), ""), (2, 7, dt.datetime(2021, 1, 4, 8), Decimal(60), ""), (3, 7, dt.datetime(2021, 1, 4, 8), Decimal(80), ""), (4, 8, dt.datetime(2021, 1, 1), Decimal(9), "")],
        "collection_id long, machine_id long, time timestamp_ntz, total decimal(18,2), summary string",
    )
    machines = spark.createDataFrame([(7, "BT000001", None), (8, "BT000008", None)], "machine_id long, machine_number string, label string")
    groups = spark.createDataFrame([(7, 15), (7, 15), (8, 16)], "machine_id long, group_id int")
    found = {tuple(r) for r in settlement.deposit_discrepancies(deposits, collections, machines, groups).collect()}
    assert found == {
        ("deposit", "BT000001", day(5), Decimal(100), "BT000001", 3, Decimal(20)), ("deposit", "BT000001", day(9), Decimal(70), "over", 3, Decimal(-10)),
        ("deposit", "BT000001", day(2), Decimal(70), "over", None, None), ("deposit", None, day(9), Decimal(1), "", None, None),
        ("collection", "BT000001", day(4), Decimal(60), None, 2, None), ("collection", "BT000001", day(4), Decimal(80), None, 3, None),
    }


def people(spark) -> tuple:
    """Accounts 1, 2 and 4 of one person, and account 3 without a number; all made up for the test."""
    accounts = spark.createDataFrame([(k, f"P{k}", dt.datetime(2021, 1, 10 * k if k < 4 else 5)) for k in (1, 2, 3, 4)], "account_id long, public_id string, created_time timestamp_ntz")
    fields = "detail_id long, account_id long, ssn string, id_type int, birth_date date, first_name string, middle_name string, last_name string, id_number string, street string, city string, state string, zip string"
    rows = [(k, k, ssn, 1, None, f"name {k}", None, None, "", None, None, None, None) for k, ssn in ((1, "000-00-0001"), (2, "000000001"), (3, "1"), (4, "000 00 0001"))]
    return accounts, spark.createDataFrame(rows, fields), spark.createDataFrame([], "phone_id long, account_id long, phone string")


def test_cash_of_one_person_is_added_up(spark):
    tx = [(1, 1, 7, 5, 0, 1, 6000), (1, 1, 7, 5, 0, 1, 6000), (2, 2, 8, 5, 0, 1, 4001), (3, 3, 7, 5, 0, 1, 10000), (4, 4, 7, 5, 1, 1, 9000), (5, 2, 7, 5, 2, 1, 1500), (6, 1, 7, 6, 0, 0, 99999), (7, 1, 7, 6, None, 1, 99999)]
    rows = [(k, account, machine, dt.datetime(2021, 1, d, 23), kind, status, Decimal(cash)) for k, account, machine, d, kind, status, cash in tx]
    transactions = spark.createDataFrame(rows, "tx_id long, account_id long, machine_id long, server_time timestamp_ntz, tx_type int, status int, cash decimal(18,2)")
    found = persons.currency_transaction_reports(transactions, *people(spark)).select("person_id", "day", "direction", "cash", "transactions", "accounts", "machines", "first_name")
    assert {tuple(r) for r in found.collect()} == {(1, day(5), "in", Decimal(10001), 2, 2, 2, "name 1"), (1, day(5), "out", Decimal(10500), 2, 2, 1, "name 1")}


def test_rejected_customers_do_not_match_themselves(spark):
    transactions = spark.createDataFrame([(2, "w"), (3, "w"), (3, "own")], "account_id long, wallet string")
    accounts, details, phones = people(spark)

    def returned(reviews, **more):
        log = spark.createDataFrame([(public_id, rejected, date) for public_id, rejected, date in reviews], "public_id string, rejected string, review_date string")
        return {(r["account_id"], tuple(r["links"]), r["first_rejected_on"]) for r in persons.returning_rejected_customers(accounts, details, phones, transactions, log, **more).collect()}

    assert returned([(" p2\t", "Yes", "01/02/2021")]) == {(1, ("ssn",), day(2)), (4, ("ssn",), day(2)), (3, ("wallet",), day(2))}
    assert returned([("P2", "Yes", "01/02/2021"), ("P1", "Yes", "01/05/2021")], excluded_wallets=["w"]) == {(1, ("ssn",), day(2)), (4, ("ssn",), day(2)), (2, ("ssn",), day(5))}
    assert returned([("P2", "No", "01/02/2021"), ("P2", "Yes", "1/2/21"), ("P2", "Yes", "01/30/2021")]) == set()


def test_customers_of_two_states_count_once_in_the_total(spark):
    """Transactions made up for the test: a blank site state, an unknown machine and a re-sent row."""
    tx = [(1, 1, 1, 7, 0, 1, 10), (1, 1, 1, 7, 0, 1, 10), (2, 1, 2, 7, 1, 1, 5), (3, 2, 2, 7, None, 1, 9), (4, 3, None, 99, 2, 1, None), (5, 3, 1, 7, 0, 0, 50)]
    rows = [(k, account, site, machine, dt.datetime(2021, 3, 31, 23), kind, status, cash and Decimal(cash)) for k, account, site, machine, kind, status, cash in tx]
    transactions = spark.createDataFrame(rows, "tx_id long, account_id long, site_id long, machine_id long, server_time timestamp_ntz, tx_type int, status int, cash decimal(18,2)")
    sites = spark.createDataFrame([(1, " il\t"), (2, " ")], "site_id long, state string")
    found = state_returns.state_volume_report(transactions, sites, spark.createDataFrame([(7, "in")], "machine_id long, state string"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("IL", False, 1, 1, Decimal(10), Decimal(0)), ("IN", False, 2, 2, Decimal(0), Decimal(5)), (None, False, 1, 1, Decimal(0), Decimal(0)), (None, True, 4, 3, Decimal(10), Decimal(5)),
    }


def test_records_of_one_person_are_brought_together(spark):
    """Customers made up for the test: two with their changed sign-ups, twins, and records with little in them."""
    born = dt.date(1980, 5, 5)
    rows = [
        (1, "Maria", "Lopez", born, "1 Elm St"), (2, " m.", "LPOEZ", born, "1 elm  st"), (3, "MARIA", "Lopez", born + dt.timedelta(1), "1 Elm St"), (4, "Maria", "Lopez", born, None),
        (5, "John", "Reed", born, "2 Oak St"), (6, "Jane", "Reed", born, "2 Oak St"), (7, "J", "Reed", born, "2 Oak St"),
        (8, "Ann", "Poe", born, "3 Fir St"), (9, "Ann", "Poe", born, "4 Fir St"), (10, "Ann", "Poe", born, ""), (11, "Ann", "Poe", born + dt.timedelta(2), "3 Fir St"),
        (12, None, "Lopez", None, None), (13, None, "Lopez", None, None), (14, None, None, born, "1 Elm St"), (15, "", "", born, "1 Elm St"), (16, "", "", born, "1 Elm St"),
    ]
    records = spark.createDataFrame(rows, "record_id long, first_name string, last_name string, birth_date date, street string")
    found = {r["record_id"]: r["person"] for r in same_person.same_persons(records).collect()}
    assert found == {k: 1 if k <= 4 else k for k in range(1, 17)}
    assert same_person.same_persons(records.limit(0)).count() == 0
