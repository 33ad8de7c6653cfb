"""Choosing one reportable address for a machine.

A machine stands at one or more sites over time and many site rows carry a
placeholder contact address. Both operators reduce the transactions to
distinct (account, machine, site) usage first, an aggregate whose size is
bounded by the number of distinct combinations rather than by the number of
transactions, and then pick by priority with aggregates, so a busy machine
never lands in one sorted task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.functions import valid_contact_address

ADDRESS_FIELDS = ("street", "city", "state", "zip")


def _site_flags(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_id",
        F.lit(True).alias("_present"),
        valid_contact_address("contact_address").alias("_valid"),
    )


def machine_site_usage(transactions: DataFrame) -> DataFrame:
    """Distinct (machine_id, site_id) pairs seen in the transactions."""
    return transactions.select("machine_id", "site_id").distinct()


def resolve_location(
    pairs: DataFrame, transactions: DataFrame, sites: DataFrame, machine_sites: DataFrame | None = None
) -> DataFrame:
    """One site per (account_id, machine_id) pair, by priority.

    1. the lowest valid site among that account's transactions at the machine;
    2. the lowest valid site among anyone's transactions at the machine;
    3. the account's own transactions at the machine, valid or not: the lowest
       site present in ``sites``, else a row with null address fields.

    Valid means the contact address is not null and not a placeholder. A pair
    with no candidate gets no row. Returns the pair columns plus
    ``priority``, ``site_id`` and the address fields.

    ``transactions`` only needs the rows of the pairs' accounts;
    ``machine_sites`` (default: derived from ``transactions``) is the distinct
    (machine_id, site_id) usage of all accounts, for the second priority.
    """
    keys = pairs.select("account_id", "machine_id").distinct()
    flags = _site_flags(sites)
    machines = keys.select("machine_id").distinct()

    own = (
        transactions.select("account_id", "machine_id", "site_id")
        .join(keys, on=["account_id", "machine_id"], how="left_semi")
        .distinct()
        .join(flags, on="site_id", how="left")
        .groupBy("account_id", "machine_id")
        .agg(
            F.min(F.when(F.col("_valid"), F.col("site_id"))).alias("_own_valid"),
            F.min(F.when(F.col("_present"), F.col("site_id"))).alias("_own_present"),
            (F.count(F.lit(1)) > 0).alias("_used"),
        )
    )
    usage = machine_sites if machine_sites is not None else machine_site_usage(transactions)
    anyone = (
        usage.join(machines, on="machine_id", how="left_semi")
        .join(flags.where(F.col("_valid")), on="site_id", how="inner")
        .groupBy("machine_id")
        .agg(F.min("site_id").alias("_any_valid"))
    )
    chosen = (
        keys.join(own, on=["account_id", "machine_id"], how="left")
        .join(anyone, on="machine_id", how="left")
        .select(
            "account_id",
            "machine_id",
            F.when(F.col("_own_valid").isNotNull(), F.lit(1))
            .when(F.col("_any_valid").isNotNull(), F.lit(2))
            .when(F.col("_used"), F.lit(3))
            .alias("priority"),
            F.when(F.col("_own_valid").isNotNull(), F.col("_own_valid"))
            .when(F.col("_any_valid").isNotNull(), F.col("_any_valid"))
            .otherwise(F.col("_own_present"))
            .alias("site_id"),
        )
        .where(F.col("priority").isNotNull())
    )
    address = sites.select("site_id", *ADDRESS_FIELDS)
    return pairs.join(chosen, on=["account_id", "machine_id"], how="inner").join(
        address, on="site_id", how="left"
    )


def best_site(machines: DataFrame, transactions: DataFrame, sites: DataFrame) -> DataFrame:
    """One site per machine: the lowest valid site among its transactions,
    else the lowest site of its transactions present in ``sites``.

    Returns ``machine_id``, ``site_id`` and ``priority`` (1 or 2); machines
    without a candidate have no row.
    """
    flags = _site_flags(sites)
    used = (
        transactions.select("machine_id", "site_id")
        .join(machines.select("machine_id"), on="machine_id", how="left_semi")
        .distinct()
        .join(flags, on="site_id", how="inner")
        .groupBy("machine_id")
        .agg(
            F.min(F.when(F.col("_valid"), F.col("site_id"))).alias("_valid_site"),
            F.min("site_id").alias("_any_site"),
        )
    )
    return used.select(
        "machine_id",
        F.coalesce("_valid_site", "_any_site").alias("site_id"),
        F.when(F.col("_valid_site").isNotNull(), F.lit(1)).otherwise(F.lit(2)).alias("priority"),
    )
