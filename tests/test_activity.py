import random
from collections import defaultdict

import pytest

from tellerscope.operators.components import connected_components
from tellerscope.plans import activity, approx
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (activity.distinct_wallets_per_account_job, activity.DISTINCT_WALLETS_PER_ACCOUNT_SQL),
        (activity.trailing_cash_by_account_job, activity.TRAILING_CASH_BY_ACCOUNT_SQL),
        (activity.structuring_alerts_job, activity.STRUCTURING_ALERTS_SQL),
        (activity.weekly_velocity_job, activity.WEEKLY_VELOCITY_SQL),
        (activity.dormant_reactivations_job, activity.DORMANT_REACTIVATIONS_SQL),
        (activity.new_account_cash_job, activity.NEW_ACCOUNT_CASH_SQL),
    ],
    ids=[
        "distinct_wallets_per_account", "trailing_cash_by_account", "structuring_alerts", "weekly_velocity",
        "dormant_reactivations", "new_account_cash",
    ],
)
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, j) for j in range(500, 520)]
    edges = spark.createDataFrame(chain + star + [(60, 61)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == _union_find(chain + star + [(60, 61)])


def test_wallet_groups_match_union_find(spark, root, duck):
    pairs = duck.execute(
        "SELECT DISTINCT account_id, wallet FROM atm_transactions WHERE wallet IS NOT NULL"
    ).fetchall()
    by_wallet = defaultdict(set)
    for account, wallet in pairs:
        by_wallet[wallet].add(account)
    links = []
    linking = defaultdict(set)
    for wallet, accounts in by_wallet.items():
        if len(accounts) >= 2:
            hub = min(accounts)
            links += [(hub, a) for a in accounts if a != hub]
            for a in accounts:
                linking[a].add(wallet)
    label = _union_find(links)
    sizes = defaultdict(int)
    for node, comp in label.items():
        sizes[comp] += 1
    want = {(n, c, sizes[c], len(linking[n])) for n, c in label.items()}
    got = {tuple(r) for r in activity.wallet_linked_account_groups_job(spark, root).collect()}
    assert got == want


def test_approx_counts_within_tolerance(spark, root, duck):
    exact = dict(duck.execute(
        "SELECT machine_id, count(DISTINCT wallet) FROM atm_transactions GROUP BY 1").fetchall())
    est = {r[0]: r[1] for r in approx.approx_distinct_wallets_per_machine_job(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    exact_days = dict(duck.execute(
        "SELECT CAST(server_time AS DATE), count(DISTINCT account_id) FROM atm_transactions GROUP BY 1").fetchall())
    est_days = {r[0]: r[1] for r in approx.approx_daily_active_accounts_job(spark, root).collect()}
    assert est_days.keys() == exact_days.keys()
    assert all(abs(est_days[d] - exact_days[d]) <= 0.05 * exact_days[d] for d in exact_days)


def test_approx_quantiles_are_values_near_their_rank(spark, root, duck):
    rows = duck.execute(
        "SELECT machine_id, list(cash ORDER BY cash) FROM (SELECT DISTINCT tx_id, machine_id, cash "
        "FROM atm_transactions WHERE tx_type = 0 AND status = 1 AND cash IS NOT NULL) GROUP BY 1").fetchall()
    values = {m: [float(v) for v in vs] for m, vs in rows}
    got = approx.approx_cash_quantiles_by_machine_job(spark, root).collect()
    assert {r["machine_id"] for r in got} == values.keys()
    for r in got:
        vs = values[r["machine_id"]]
        n = len(vs)
        assert r["count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_wallets(spark, root, duck):
    exact = duck.execute(
        "SELECT wallet, count(*) FROM (SELECT DISTINCT tx_id, wallet FROM atm_transactions WHERE wallet IS NOT NULL) "
        "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100").fetchall()
    got = [tuple(r) for r in approx.approx_top_wallets_job(spark, root).collect()]
    assert sorted(got) == sorted(exact)


def test_components_of_a_chain_with_its_lowest_ids_at_both_ends(spark):
    inner = list(range(2, 400))
    random.Random(1).shuffle(inner)
    chain = [0, *inner, 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
