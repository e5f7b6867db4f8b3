"""Default parameters of the packaged reports.

Operators take these as arguments; the packaged queries in ``plans.queries``
bind them so that a report over a data folder is one call. The reporting date
replaces the wall clock, so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt

# Reporting date of the account, cadence and digest reports.
REPORT_AS_OF = dt.date(2025, 4, 30)

# Date range of the chat bot's ad-hoc spending queries.
ADHOC_START = dt.date(2025, 1, 1)
ADHOC_END = dt.date(2025, 3, 31)
ADHOC_PAYEE_FILTER = "mart"

# Load run: the run date, the lookback window and the load time stamped on rows.
LOAD_AS_OF = dt.date(2025, 6, 30)
LOAD_DAYS_BACK = 14
LOADED_AT = dt.datetime(2025, 7, 1, 2, 0, 0, tzinfo=dt.timezone.utc)

# Result sizes of the chat bot's lists and of the stored conversation history.
PAYEE_LIMIT = 200
RECENT_LIMIT = 20
HISTORY_MESSAGES = 20

# First of the daily runs that have filled the CSV archive; the last is LOAD_AS_OF.
ARCHIVE_FIRST_RUN = dt.date(2025, 5, 1)
