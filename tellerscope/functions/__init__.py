"""Column expressions: cleaning, parsing, decoding and formatting rules.

Each helper returns a ``Column`` built only from Spark's built-in functions,
so it runs inside whole-stage code generation and never leaves the JVM.
"""

from tellerscope.functions.aggregates import (
    count_distinct_with_null,
    count_nonzero,
    mean_of,
    total_of,
    total_where,
)
from tellerscope.functions.dates import (
    format_report_date,
    in_date_range,
    in_previous_month,
    month_start,
    ntz_literal,
    parse_slash_date,
    previous_month_start,
    utc_day,
)
from tellerscope.functions.text import (
    clean_deposit_amount,
    decode_id_type,
    decode_tx_type,
    exclude_keeping_nulls,
    exclude_values,
    format_cash,
    parse_export_day,
    parse_signed_amount,
    phone_digits,
    phone_ten,
    remove_text,
    starts_with_any,
    strip_trailing_repeats,
    terminal_serial,
    valid_contact_address,
)

__all__ = [
    "count_distinct_with_null",
    "count_nonzero",
    "exclude_keeping_nulls",
    "exclude_values",
    "format_report_date",
    "mean_of",
    "total_of",
    "total_where",
    "clean_deposit_amount",
    "decode_id_type",
    "decode_tx_type",
    "format_cash",
    "in_date_range",
    "in_previous_month",
    "month_start",
    "ntz_literal",
    "parse_export_day",
    "parse_signed_amount",
    "parse_slash_date",
    "phone_digits",
    "phone_ten",
    "previous_month_start",
    "remove_text",
    "starts_with_any",
    "strip_trailing_repeats",
    "terminal_serial",
    "utc_day",
    "valid_contact_address",
]
