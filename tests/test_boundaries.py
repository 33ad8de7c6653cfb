"""Hand-built edge cases with known answers. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from tellerscope import schemas
from tellerscope.plans import activity, case_file, identity, reconciliation, review, screening, volume

T0 = dt.datetime(2021, 2, 10, 12, 0)


def make(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tx(spark, rows):
    base = {"status": 1, "tx_type": 0, "currency": "USD", "machine_id": 1, "site_id": 10}
    out = []
    for i, r in enumerate(rows):
        row = dict(base, tx_id=r.get("tx_id", 1000 + i), server_time=r.get("server_time", T0))
        row.update(r)
        out.append(row)
    return make(spark, schemas.TRANSACTIONS, out)


def accounts(spark, rows):
    out = []
    for r in rows:
        row = {"public_id": f"U{r['account_id']}", "created_time": dt.datetime(2020, 1, 1)}
        row.update(r)
        out.append(row)
    return make(spark, schemas.ACCOUNTS, out)


def test_high_volume_bands_are_half_open(spark):
    totals = ["99999.99", "100000.00", "199999.99", "600000.00", "1100000.00"]
    t = tx(spark, [{"account_id": i, "cash": D(v)} for i, v in enumerate(totals)]
           + [{"account_id": 9, "cash": D("500000.00"), "server_time": dt.datetime(2020, 2, 15)}])
    a = accounts(spark, [{"account_id": i} for i in range(10)])
    got = {r["public_id"]: r["band_floor"] for r in
           screening.high_volume_customers(t, a, dt.date(2021, 3, 15)).collect()}
    assert got == {"U1": 100000, "U2": 100000, "U3": 600000}


def test_shared_wallet_needs_two_customers_and_a_true_previous_month(spark):
    t = tx(spark, [
        {"account_id": 1, "wallet": "solo", "cash": D("5.00")},
        {"account_id": 1, "wallet": "solo", "cash": D("6.00")},
        {"account_id": 1, "wallet": "pool", "cash": D("7.00")},
        {"account_id": 2, "wallet": "pool", "cash": D("8.00"), "site_id": 99},
        {"account_id": 3, "wallet": "dec", "server_time": dt.datetime(2020, 12, 1), "cash": D("1.00")},
        {"account_id": 4, "wallet": "dec", "server_time": dt.datetime(2020, 12, 31, 23, 59), "cash": D("1.00")},
        {"account_id": 5, "wallet": "jan", "server_time": dt.datetime(2021, 1, 1), "cash": D("1.00")},
        {"account_id": 6, "wallet": "jan", "server_time": dt.datetime(2021, 1, 1), "cash": D("1.00")},
    ])
    a = accounts(spark, [{"account_id": i} for i in range(1, 7)])
    sites = make(spark, schemas.SITES, [{"site_id": 10}])
    details = make(spark, schemas.ACCOUNT_DETAILS, [])
    feb = screening.shared_wallets(t, a, details, sites, dt.date(2021, 3, 2)).collect()
    assert {(r["wallet"], r["public_id"], r["cash_sent"]) for r in feb} == {("pool", "U1", D("7.00")), ("pool", "U2", None)}
    jan = screening.shared_wallets(t, a, details, sites, dt.date(2021, 1, 20)).collect()
    assert {r["wallet"] for r in jan} == {"dec"}


def test_stacking_keeps_close_neighbours_on_one_machine_only(spark):
    created = [dt.datetime(2021, 2, 3, 10, 0, 0), dt.datetime(2021, 2, 3, 10, 59, 59), dt.datetime(2021, 2, 3, 11, 59, 59)]
    a = accounts(spark, [{"account_id": i, "created_time": c} for i, c in enumerate(created)]
                 + [{"account_id": 10, "created_time": dt.datetime(2021, 2, 5, 9, 0)},
                    {"account_id": 11, "created_time": dt.datetime(2021, 2, 5, 9, 10)}])
    t = tx(spark, [{"account_id": i, "machine_id": 1} for i in range(3)]
           + [{"account_id": 10, "machine_id": 2}, {"account_id": 11, "machine_id": 3}])
    m = make(spark, schemas.MACHINES, [{"machine_id": i, "machine_number": f"BT00000{i}"} for i in (1, 2, 3)])
    got = screening.stacked_accounts(a, t, m, dt.date(2021, 3, 1)).collect()
    assert sorted(r["public_id"] for r in got) == ["U0", "U1"]


def test_bursts_chain_across_midnight(spark):
    times = [dt.datetime(2021, 1, 1, 23, 20), dt.datetime(2021, 1, 1, 23, 50), dt.datetime(2021, 1, 2, 0, 30),
             dt.datetime(2021, 1, 2, 5, 0)]
    a = accounts(spark, [{"account_id": i, "created_time": c, "created_at_machine_id": 7} for i, c in enumerate(times)])
    m = make(spark, schemas.MACHINES, [])
    got = screening.stacking_bursts(a, m).collect()
    assert [(r["accounts"], r["burst_start"], r["public_ids"]) for r in got] == [(3, times[0], ["U0", "U1", "U2"])]


def test_identity_phone_and_codes(spark):
    a = accounts(spark, [{"account_id": 1}, {"account_id": 2}])
    d = make(spark, schemas.ACCOUNT_DETAILS, [{"detail_id": 5, "account_id": 1, "id_type": 4},
                                              {"detail_id": 3, "account_id": 2, "id_type": 3}])
    p = make(spark, schemas.ACCOUNT_PHONES, [{"phone_id": 1, "account_id": 1, "phone": "+1 (312) 555-0100"}])
    got = {r["account_id"]: (r["phone"], r["id_type"]) for r in identity.enriched_accounts(a, d, p).collect()}
    assert got == {1: ("3125550100", "4"), 2: (None, "Driver's license/State ID")}


def _case(spark, account_ids):
    rows = [{"case_id": 1, "position": i, "public_id": f" u{a} ", "requested_time": T0} for i, a in enumerate(account_ids)]
    return make(spark, schemas.CASE_REQUESTS, rows)


def test_location_priorities(spark):
    sites = make(spark, schemas.SITES, [
        {"site_id": 10, "contact_address": "N/A", "street": "own"},
        {"site_id": 11, "contact_address": "1 Real St", "street": "other"},
        {"site_id": 12, "contact_address": "123 Main St.", "street": "dummy"},
    ])
    m = make(spark, schemas.MACHINES, [{"machine_id": i, "machine_number": f"BT00000{i}"} for i in (1, 2, 3)])
    a = accounts(spark, [{"account_id": 1, "created_at_machine_id": 1}, {"account_id": 2, "created_at_machine_id": 2},
                         {"account_id": 3, "created_at_machine_id": 3}, {"account_id": 9}])
    t = tx(spark, [{"account_id": 1, "machine_id": 1, "site_id": 10}, {"account_id": 9, "machine_id": 1, "site_id": 11},
                   {"account_id": 2, "machine_id": 2, "site_id": 12}])
    requests = case_file.load_case_requests(_case(spark, [1, 2, 3]), a)
    got = {(r["machine_number"], r["street"]) for r in case_file.case_signup_locations(requests, a, t, m, sites).collect()}
    assert got == {("BT000001", "other"), ("BT000002", "dummy")}


def test_case_totals_and_trailing_anchor(spark):
    a = accounts(spark, [{"account_id": 1, "updated_time": dt.datetime(2021, 2, 1, 9, 0)}])
    m = make(spark, schemas.MACHINES, [{"machine_id": 1, "machine_number": "BT000001"}])
    t = tx(spark, [
        {"account_id": 1, "tx_type": 0, "cash": D("100.00"), "server_time": dt.datetime(2021, 1, 1, 23, 0), "wallet": "A"},
        {"account_id": 1, "tx_type": 1, "cash": D("40.00"), "server_time": dt.datetime(2021, 1, 2, 8, 0), "wallet": "A"},
        {"account_id": 1, "tx_type": 2, "cash": D("25.00"), "server_time": dt.datetime(2021, 1, 2, 9, 0)},
        {"account_id": 1, "tx_type": 9, "cash": D("5.00"), "server_time": dt.datetime(2021, 1, 3, 9, 0)},
    ])
    requests = case_file.load_case_requests(_case(spark, [1]), a)
    total = case_file.case_totals(requests, a, t, m).collect()[0]
    assert (total["total_bought"], total["total_withdrawn"], total["grand_total"], total["trailing_total"]) == (
        D("100.00"), D("25.00"), D("130.00"), D("30.00"))
    assert total["wallet_count"] == 2
    wallets = {(r["wallet"], r["is_total"], r["cash"]) for r in case_file.case_wallet_totals(requests, a, t, m).collect()}
    assert wallets == {("A", False, D("140.00")), (None, True, D("140.00"))}


def test_deposit_cleaning_and_matching(spark):
    def line(amount, notes, provisional=""):
        row = {c: "" for c in schemas.BANK_DEPOSITS.fieldNames()}
        row.update(sheet="Jan", settle_date="01/25/2021", terminal="x BT000042 y", amount=amount, notes=notes,
                   provisional=provisional)
        return row

    deposits = make(spark, schemas.BANK_DEPOSITS, [
        line("-$ 1,234.50", "mislabeled BT000042"), line("$ -", "?"), line("$10.00", "over 20"),
        line("$10.00", "BD 1"), line("$10.00", "bd 1"), line("$10.00", "BT000042", "Provisional"),
        line("$99.00", "BT000042"),
    ])
    clean = reconciliation.clean_bank_deposits(deposits).collect()
    assert [(r["amount"], r["notes"]) for r in clean] == [
        (D("1234.50"), "BT000042"), (None, "?"), (D("10.00"), "over 20"), (D("10.00"), "bd 1"), (D("99.00"), "BT000042")]
    assert clean[0]["terminal"] == "BT000042"
    dropped = {r["notes"]: r["reason"] for r in reconciliation.dropped_bank_deposits(deposits).collect()}
    assert dropped == {"BD 1": "notes", "BT000042": "provisional"}

    m = make(spark, schemas.MACHINES, [{"machine_id": 1, "machine_number": "BT000042"}])
    g = make(spark, schemas.MACHINE_GROUPS, [{"machine_id": 1, "group_id": 15}, {"machine_id": 1, "group_id": 15}])
    c = make(spark, schemas.CASH_COLLECTIONS, [
        {"collection_id": 1, "machine_id": 1, "time": T0, "total": D("1234.50"), "summary": "a, dispenser_reject = {}, recycler_missing = {}, recycler_unknown = {}"},
        {"collection_id": 2, "machine_id": 1, "time": T0, "total": D("1234.50"), "summary": "b"},
    ])
    out = reconciliation.reconcile_deposits(deposits, c, m, g, [dt.date(2021, 1, 25)]).collect()
    first = sorted((r["collection_id"], r["collection_record"], r["match_count"]) for r in out if r["notes"] == "BT000042"
                   and r["amount"] == D("1234.50"))
    assert first == [(1, "a", 2), (2, "b", 2)]
    notes = {r["notes"]: (r["collection_record"], r["matching_note"]) for r in out}
    assert notes["?"] == ("Part of a Later Week's Report", "")
    assert notes["over 20"] == (None, "Double Check")


def test_export_fill_then_exclude_and_zero_days(spark):
    rows = [
        {"source": "s", "file_name": "f", "line_no": 10, "date_time": "Jan 1, 2021, 3:04 PM", "sent_to": "HOUSE", "addr_amount": "1.0"},
        {"source": "s", "file_name": "f", "line_no": 11, "date_time": None, "sent_to": "w", "addr_amount": "2.0"},
        {"source": "s", "file_name": "f", "line_no": 12, "date_time": "Jan 3, 2021, 1:00 AM", "sent_to": None, "addr_amount": ""},
        {"source": "s", "file_name": "f", "line_no": 13, "date_time": None, "sent_to": "w", "addr_amount": "4.5"},
    ]
    exports = make(spark, schemas.COMPETITOR_EXPORTS, rows)
    got = [(r["day"].day, r["amount"]) for r in
           volume.competitor_daily_volume(exports, ["HOUSE"]).orderBy("day").collect()]
    assert got == [(1, D("2.0")), (2, D("0")), (3, D("4.5"))]


def test_internal_day_is_utc(spark):
    t = tx(spark, [{"tx_type": 0, "coin": "BTC", "crypto": D("1.5"), "server_time": dt.datetime(2021, 1, 1, 20, 0)}])
    got = volume.internal_daily_volume(t, dt.date(2021, 1, 31), source_tz="America/Chicago").collect()
    assert [(r["day"], r["amount"]) for r in got] == [(dt.date(2021, 1, 2), D("1.5"))]


def test_kpis_count_rows_but_not_blank_amounts(spark):
    rows = [{"sheet": "M", "review_date": "01/02/2021", "public_id": "U1", "rejected": "Yes", "reason": "R",
             "department": "Compliance", "month_amount": amt, "life_amount": "", "notes": ""}
            for amt in ("$0.00", "", "$10.00")]
    rows.append(dict(rows[0], rejected="yes", month_amount="$500.00"))
    log = make(spark, schemas.REVIEW_LOG, rows)
    s = [r for r in review.rejection_summary(log, "M").collect() if not r["is_total"]][0]
    assert (s["nonzero"], s["total"], s["mean"], s["max"]) == (1, D("10.00"), 5.0, D("10.00"))
    kpis = {(r["dimension"], r["metric"]): r["value"] for r in review.rejection_kpis(log, "M").collect()}
    assert kpis[("reason", "rows")] == 3.0 and kpis[("reason", "month_mean")] == 5.0
    assert kpis[("reason", "life_mean")] is None and kpis[("reason", "life_sum")] == 0.0
    assert len(kpis) == 10


def test_empty_inputs_give_empty_typed_results(spark):
    t = tx(spark, [])
    a = accounts(spark, [])
    result = screening.high_volume_customers(t, a, dt.date(2021, 3, 1))
    assert result.count() == 0
    assert result.schema.simpleString() == (
        "struct<band_floor:bigint,public_id:string,total_cash:decimal(28,2),last_time:timestamp_ntz>")


def test_structuring_needs_several_buys_each_under_the_threshold(spark):
    day = dt.datetime(2021, 2, 10, 9, 0)
    t = tx(spark, [
        # account 1: two buys of 5,000.00 reach the threshold exactly; a re-sent copy and a sell are ignored
        {"tx_id": 1, "account_id": 1, "cash": D("5000.00"), "server_time": day, "machine_id": 1},
        {"tx_id": 2, "account_id": 1, "cash": D("5000.00"), "server_time": day + dt.timedelta(hours=3), "machine_id": 2},
        {"tx_id": 2, "account_id": 1, "cash": D("5000.00"), "server_time": day + dt.timedelta(hours=3), "machine_id": 2},
        {"tx_id": 3, "account_id": 1, "cash": D("9000.00"), "server_time": day, "tx_type": 1},
        # account 2: one buy at the threshold is a reportable buy, not a split one
        {"tx_id": 4, "account_id": 2, "cash": D("10000.00"), "server_time": day},
        {"tx_id": 5, "account_id": 2, "cash": D("100.00"), "server_time": day},
        # account 3: just under the threshold in total, and a failed buy does not count
        {"tx_id": 6, "account_id": 3, "cash": D("4999.99"), "server_time": day},
        {"tx_id": 7, "account_id": 3, "cash": D("5000.00"), "server_time": day},
        {"tx_id": 8, "account_id": 3, "cash": D("5000.00"), "server_time": day, "status": 0},
        # account 4: enough in total, but split over two calendar days
        {"tx_id": 9, "account_id": 4, "cash": D("6000.00"), "server_time": dt.datetime(2021, 2, 10, 23, 30)},
        {"tx_id": 10, "account_id": 4, "cash": D("6000.00"), "server_time": dt.datetime(2021, 2, 11, 0, 30)},
        # account 5 has no account row and is still reported; a null cash buy is skipped
        {"tx_id": 11, "account_id": 5, "cash": D("9999.99"), "server_time": day},
        {"tx_id": 12, "account_id": 5, "cash": D("0.01"), "server_time": day},
        {"tx_id": 13, "account_id": 5, "cash": None, "server_time": day},
    ])
    a = accounts(spark, [{"account_id": i} for i in (1, 2, 3, 4)])
    got = {r["account_id"]: r for r in activity.structuring_alerts(t, a).collect()}
    assert set(got) == {1, 5}
    assert (got[1]["buys"], got[1]["machines"], got[1]["total_cash"]) == (2, 2, D("10000.00"))
    assert got[1]["public_id"] == "U1" and got[1]["day"] == dt.date(2021, 2, 10)
    assert (got[5]["public_id"], got[5]["buys"], got[5]["largest_buy"]) == (None, 2, D("9999.99"))


def test_weekly_velocity_flags_a_week_far_above_the_accounts_history(spark):
    monday = dt.datetime(2021, 1, 4, 10, 0)
    rows = []
    for week, cash in enumerate(["100.00", "120.00", "80.00", "100.00", "5000.00", "100.00"]):
        rows.append({"account_id": 1, "cash": D(cash), "server_time": monday + dt.timedelta(weeks=week, days=week % 3)})
    rows.append({"account_id": 1, "cash": D("50.00"), "server_time": monday + dt.timedelta(weeks=1), "wallet": "w1"})
    rows.append({"account_id": 1, "cash": D("50.00"), "server_time": monday + dt.timedelta(weeks=1), "wallet": "w2",
                 "machine_id": 2})
    t = tx(spark, rows)
    got = {r["week"]: r for r in activity.weekly_velocity(t, accounts(spark, [{"account_id": 1}])).collect()}
    weeks = sorted(got)
    assert weeks[0] == dt.date(2021, 1, 4) and len(weeks) == 6
    assert [got[w]["prior_weeks"] for w in weeks] == [0, 1, 2, 3, 4, 5]
    assert [got[w]["unusual"] for w in weeks] == [False, False, False, False, True, False]
    second = got[weeks[1]]
    assert (second["buys"], second["cash"], second["machines"], second["wallets"]) == (3, D("220.00"), 2, 2)
    assert got[weeks[4]]["prior_mean"] == D("125.00")


def test_dormant_reactivation_counts_the_spell_from_the_last_buy_or_signup(spark):
    t = tx(spark, [
        # account 1: a buy, 90 quiet days, then 3,000.00 over two buys (a re-sent copy ignored)
        {"tx_id": 1, "account_id": 1, "cash": D("50.00"), "server_time": dt.datetime(2020, 9, 1, 12)},
        {"tx_id": 2, "account_id": 1, "cash": D("2000.00"), "server_time": dt.datetime(2020, 11, 30, 9)},
        {"tx_id": 3, "account_id": 1, "cash": D("1000.00"), "server_time": dt.datetime(2020, 11, 30, 18), "machine_id": 2},
        {"tx_id": 3, "account_id": 1, "cash": D("1000.00"), "server_time": dt.datetime(2020, 11, 30, 18), "machine_id": 2},
        # account 2: 89 quiet days are not enough; a failed buy and a sell do not break or end a spell
        {"tx_id": 4, "account_id": 2, "cash": D("50.00"), "server_time": dt.datetime(2020, 9, 1)},
        {"tx_id": 5, "account_id": 2, "cash": D("50.00"), "server_time": dt.datetime(2020, 10, 1), "status": 0},
        {"tx_id": 6, "account_id": 2, "cash": D("9000.00"), "server_time": dt.datetime(2020, 11, 29)},
        {"tx_id": 7, "account_id": 2, "cash": D("9000.00"), "server_time": dt.datetime(2021, 3, 1), "tx_type": 1},
        # account 3: a sleeper, first buy long after signup; 2,999.99 on a later spell is under the cash floor
        {"tx_id": 8, "account_id": 3, "cash": D("5000.00"), "server_time": dt.datetime(2020, 6, 1)},
        {"tx_id": 9, "account_id": 3, "cash": D("2999.99"), "server_time": dt.datetime(2020, 12, 1)},
        # account 4 has no account row: its first buy has no spell to measure
        {"tx_id": 10, "account_id": 4, "cash": D("7000.00"), "server_time": dt.datetime(2020, 12, 1)},
    ])
    a = accounts(spark, [{"account_id": 1}, {"account_id": 2}, {"account_id": 3}])
    got = {r["account_id"]: r for r in activity.dormant_reactivations(t, a).collect()}
    assert set(got) == {1, 3}
    one = got[1]
    assert (one["day"], one["previous_day"], one["idle_days"], one["since"]) == (
        dt.date(2020, 11, 30), dt.date(2020, 9, 1), 90, "last_buy")
    assert (one["buys"], one["cash"], one["machines"], one["public_id"]) == (2, D("3000.00"), 2, "U1")
    three = got[3]
    assert (three["previous_day"], three["since"], three["idle_days"]) == (dt.date(2020, 1, 1), "signup", 152)


def test_new_account_cash_counts_the_signup_day_and_six_more(spark):
    signup = dt.datetime(2021, 2, 1, 15, 0)
    t = tx(spark, [
        # account 1: 5,000.00 over the signup day and day six; a re-sent copy counts once
        {"tx_id": 1, "account_id": 1, "cash": D("2000.00"), "server_time": dt.datetime(2021, 2, 1, 16, 0)},
        {"tx_id": 2, "account_id": 1, "cash": D("3000.00"), "server_time": dt.datetime(2021, 2, 7, 23, 59)},
        {"tx_id": 2, "account_id": 1, "cash": D("3000.00"), "server_time": dt.datetime(2021, 2, 7, 23, 59)},
        # account 2: the day-seven buy is outside the first week, the failed buy and the sell never count
        {"tx_id": 3, "account_id": 2, "cash": D("4000.00"), "server_time": dt.datetime(2021, 2, 2)},
        {"tx_id": 4, "account_id": 2, "cash": D("4000.00"), "server_time": dt.datetime(2021, 2, 8)},
        {"tx_id": 5, "account_id": 2, "cash": D("4000.00"), "server_time": dt.datetime(2021, 2, 3), "status": 0},
        {"tx_id": 6, "account_id": 2, "cash": D("4000.00"), "server_time": dt.datetime(2021, 2, 3), "tx_type": 1},
        # account 3: earlier in the signup day than the signup time still counts; a null cash adds nothing
        {"tx_id": 7, "account_id": 3, "cash": D("5000.00"), "server_time": dt.datetime(2021, 2, 1, 9, 0)},
        {"tx_id": 8, "account_id": 3, "cash": None, "server_time": dt.datetime(2021, 2, 2)},
        # account 4 has no account row
        {"tx_id": 9, "account_id": 4, "cash": D("9000.00"), "server_time": dt.datetime(2021, 2, 2)},
    ])
    a = accounts(spark, [{"account_id": i, "created_time": signup} for i in (1, 2, 3)])
    got = {r["account_id"]: r for r in activity.new_account_cash(t, a).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["buys"], got[1]["active_days"], got[1]["cash"]) == (2, 2, D("5000.00"))
    assert got[1]["first_buy_time"] == dt.datetime(2021, 2, 1, 16, 0) and got[1]["public_id"] == "U1"
    assert (got[3]["buys"], got[3]["active_days"], got[3]["cash"]) == (2, 2, D("5000.00"))
