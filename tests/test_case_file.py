import datetime as dt

import pytest

from tellerscope.plans import case_file
from tellerscope.sources import Tables, case_requests_from_ids
from tests.compare import assert_same

CASES = [
    (case_file.load_case_requests_job, case_file.LOAD_CASE_REQUESTS_SQL),
    (case_file.case_identities_job, case_file.CASE_IDENTITIES_SQL),
    (case_file.case_signup_locations_job, case_file.CASE_SIGNUP_LOCATIONS_SQL),
    (case_file.case_transactions_job, case_file.CASE_TRANSACTIONS_SQL),
    (case_file.case_totals_job, case_file.CASE_TOTALS_SQL),
    (case_file.case_wallet_totals_job, case_file.CASE_WALLET_TOTALS_SQL),
    (case_file.case_transaction_locations_job, case_file.CASE_TRANSACTION_LOCATIONS_SQL),
    (case_file.case_file_report_job, case_file.CASE_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _requests(spark, cases):
    when = dt.datetime(2021, 3, 1)
    out = None
    for case_id, ids in cases.items():
        part = case_requests_from_ids(spark, case_id, ids, when)
        out = part if out is None else out.unionByName(part)
    return out


def test_case_files_are_written_per_case_and_replaced(spark, root, tmp_path):
    t = Tables(spark, root)
    active = t.transactions.select("account_id")
    busy = t.accounts.join(active, "account_id", "left_semi").select("public_id").first()["public_id"]
    idle = t.accounts.join(active, "account_id", "left_anti").select("public_id").first()
    assert idle is not None, "the tables need an account without transactions"
    out = str(tmp_path / "cases")

    # Case 1 has an account with transactions and an ID that matches nobody;
    # case 2 only an account that never transacted.
    t.case_requests = _requests(spark, {1: [busy, "NOBODY-0000"], 2: [idle["public_id"]]})
    written = case_file.write_case_files(case_file.case_file_tables(t), out)
    assert {r["case_id"] for r in written["identities"].collect()} == {1, 2}
    assert {r["case_id"] for r in written["transactions"].collect()} == {1}
    assert [(r["case_id"], r["requested"]) for r in written["unmatched_requests"].collect()] == [(1, "NOBODY-0000")]
    counts = {r["case_id"]: r for r in case_file.case_file_counts(written).collect()}
    assert counts[2]["identities"] == 1 and counts[2]["transactions"] == 0 and counts[2]["wallets"] == 0
    assert counts[1]["found"] == 1 and counts[1]["requested"] == 2

    # A rerun with only case 2 replaces every table, including the emptied ones.
    t.case_requests = _requests(spark, {2: [idle["public_id"]]})
    written = case_file.write_case_files(case_file.case_file_tables(t), out)
    assert {r["case_id"] for r in written["identities"].collect()} == {2}
    assert written["transactions"].count() == 0
    assert written["unmatched_requests"].count() == 0
