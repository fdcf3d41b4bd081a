"""Default parameters of the month-end close jobs.

The close runs as of mid-month: the open month is live, earlier months may be locked
to a finance workbook upload. Jobs take these as keyword arguments so a scheduler can
pass the real dates; the defaults describe the close of June 2026.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2026, 6, 15)

# The open month the live CRM build covers.
OPEN_MONTH_START = dt.date(2026, 6, 1)
OPEN_MONTH_END = dt.date(2026, 6, 30)

# The full history the live build covers when months are merged with uploads.
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2026, 6, 30)

# Workbook uploads: the deal sheet of the standalone parser and the cutoff for deal months.
FLASH_SHEET = "2026 Data"
FLASH_CUTOFF = AS_OF

# Month ends reported by the headcount and efficiency jobs.
REPORT_FIRST_MONTH = dt.date(2023, 1, 1)
REPORT_LAST_MONTH = dt.date(2026, 5, 1)
EFFICIENCY_LAST_MONTH = dt.date(2026, 6, 1)
