"""Parameters of the packaged standard runs.

The query functions in ``tidewatch.plans`` take only a session and a data
folder; these are the parameters they run with. Call the operators or the
``run_*`` jobs directly to use other values.
"""

from __future__ import annotations

from tidewatch.functions.time import TimeWindow, parse_instant

# The standard audit window: [2026-03-02 00:17:00, 2026-03-28 00:00:00) UTC. It starts
# off the hour on purpose, so window-anchored buckets differ from epoch-anchored ones.
REPORT_WINDOW_START = "2026-03-02T00:17:00Z"
REPORT_WINDOW_END = "2026-03-28T00:00:00"
REPORT_WINDOW = TimeWindow.of(REPORT_WINDOW_START, REPORT_WINDOW_END)

# The account whose blocklist, feeds and alerts the standard triage runs act on.
TARGET_ACCOUNT = "Account 03"
# A second account, and a site of another account, for runs over several scopes.
SECOND_ACCOUNT = "Account 05"
TARGET_SITE = "Data Center 5"

# Bulk alert update: product and status matched, and the actions applied.
ALERT_PRODUCT = "Identity"
ALERT_STATUS = "NEW"
ALERT_RUN_ID = "bulk-0001"
ALERT_NOTE = "closed in bulk"
ALERT_BATCH_SIZE = 250

# The times as of which the standard runs bring the blocklist in step with the feeds.
SYNC_TIMES = (parse_instant("2026-02-01"), parse_instant("2026-03-01"))
