"""Sources and sinks: checked table scans, sheet and export readers, report writers."""

from tellerscope.sources.sinks import publish, read_back, replace_feed, write_by_key, write_report
from tellerscope.sources.sheets import case_requests_from_ids, scan_exports, scan_headed_sheet, scan_positional_sheet
from tellerscope.sources.tables import Tables, read_table, scan_table

__all__ = [
    "Tables",
    "case_requests_from_ids",
    "publish",
    "read_back",
    "read_table",
    "replace_feed",
    "scan_exports",
    "scan_headed_sheet",
    "scan_positional_sheet",
    "scan_table",
    "write_by_key",
    "write_report",
]
