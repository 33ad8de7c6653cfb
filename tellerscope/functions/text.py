"""Text cleaning and formatting rules as built-in Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerscope.schemas import CASH

# Contact addresses that mean "no real address": empty, not applicable, and the
# placeholder street used for machines whose site was never filled in.
PLACEHOLDER_ADDRESSES = ("", "N/A", "123 Main St.")

# The three empty fields the collection record appends, possibly repeated.
COLLECTION_BOILERPLATE = ", dispenser_reject = {}, recycler_missing = {}, recycler_unknown = {}"

# Identity document codes: 1 and 3 are driver's licences or state IDs, 2 is a passport.
ID_TYPE_LABELS = {1: "Driver's license/State ID", 2: "Passport", 3: "Driver's license/State ID"}

# Transaction type codes.
TX_TYPE_LABELS = {0: "Buy", 1: "Sell", 2: "Withdraw"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_signed_amount(c: str | Column) -> Column:
    """Sheet money text to ``decimal(18,2)``: ``$1,234.50`` -> 1234.50.

    Removes every ``$`` and ``,``, trims spaces, then accepts only an optional
    ``-`` directly followed by digits and an optional fraction. Anything else,
    empty text included, is null, so the sign survives and ``$ -`` is null.
    """
    text = F.trim(F.regexp_replace(_col(c), r"[$,]", ""))
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast(CASH))


def clean_deposit_amount(c: str | Column) -> Column:
    """Bank deposit amount text to ``decimal(18,2)``, dropping the sign.

    Strips every leading ``$``, space and ``-``, removes commas and reads the
    rest as a number; ``-$ 1,234.50`` is 1234.50 and ``$ -`` is null.
    """
    stripped = F.ltrim(_col(c), F.lit("$ -"))
    return F.replace(stripped, F.lit(","), F.lit("")).try_cast(CASH)


def terminal_serial(c: str | Column) -> Column:
    """The first ``BT`` plus the six characters after it, or null if absent."""
    return F.regexp_substr(_col(c), F.lit("BT.{6}"))


def remove_text(c: str | Column, text: str) -> Column:
    """Remove every occurrence of ``text``; nothing else changes."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def strip_trailing_repeats(c: str | Column, suffix: str = COLLECTION_BOILERPLATE) -> Column:
    """Remove any number of trailing repeats of the whole string ``suffix``."""
    pattern = "(?:" + re.escape(suffix) + r")+\z"
    return F.regexp_replace(_col(c), pattern, "")


def phone_digits(c: str | Column) -> Column:
    """The phone with every character that is not 0-9 removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def phone_ten(c: str | Column) -> Column:
    """The last ten digits of the phone, or all of them when fewer."""
    return F.right(phone_digits(c), F.lit(10))


def _decode(c: str | Column, labels: dict[int, str]) -> Column:
    col = _col(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label))
    return expr.otherwise(col.cast("string"))


def decode_id_type(c: str | Column) -> Column:
    """Identity document code to its label; other codes stay as decimal text."""
    return _decode(c, ID_TYPE_LABELS)


def decode_tx_type(c: str | Column) -> Column:
    """Transaction type code to Buy, Sell or Withdraw; other codes as text."""
    return _decode(c, TX_TYPE_LABELS)


def format_cash(amount: str | Column, currency: str | Column) -> Column:
    """Cash with two decimals, a space, then the currency; null if either is."""
    return F.concat(_col(amount).cast(CASH).cast("string"), F.lit(" "), _col(currency))


def parse_export_day(c: str | Column) -> Column:
    """Day of an export's ``Mar 5, 2021, 3:04 PM`` text, or null.

    Takes the first 13 characters, removes commas and trailing spaces, and
    reads month abbreviation, day and year.
    """
    text = F.rtrim(F.replace(F.substring(_col(c), 1, 13), F.lit(","), F.lit("")))
    return F.try_to_date(text, "MMM d yyyy")


def valid_contact_address(c: str | Column, placeholders: Iterable[str] = PLACEHOLDER_ADDRESSES) -> Column:
    """True for a non-null contact address that is not a placeholder."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(list(placeholders))


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of ``prefixes`` (case-sensitive); null text is false."""
    col = F.coalesce(_col(c), F.lit(""))
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | col.startswith(prefix)
    return cond


def exclude_values(c: str | Column, values: Iterable[str]) -> Column:
    """SQL ``NOT IN`` a blocklist: true for listed-out values, false for null."""
    col = _col(c)
    values = list(values)
    return col.isNotNull() & ~col.isin(values) if values else col.isNotNull()


def exclude_keeping_nulls(c: str | Column, values: Iterable[str]) -> Column:
    """Not equal to any listed value, with null rows kept (a spreadsheet's ``!=``)."""
    col = _col(c)
    values = list(values)
    return col.isNull() | ~col.isin(values) if values else F.lit(True)
