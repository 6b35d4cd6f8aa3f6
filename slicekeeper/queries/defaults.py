"""Default parameters of the ready-made queries.

The tables describe a billing store whose content runs to 2025-06-30, so the default run
date is the day after.
"""

import datetime as dt

AS_OF = dt.date(2025, 7, 1)
RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
# Jobs that archive and then restore or expire start from the last day with content.
LAST_DAY = dt.date(2025, 6, 30)
RETURN_UPTO = dt.date(2024, 6, 30)
EXPIRE_ON = dt.date(2025, 9, 30)
NIGHT_AT = dt.datetime(2025, 6, 1, 0, 30, tzinfo=dt.timezone.utc)
RUN_ID = "run-20250701"
RESTORE_UPTO = dt.date(2025, 7, 1)
RESTORE_TS = dt.datetime(2025, 7, 2, tzinfo=dt.timezone.utc)
# Root of the old archive storage layout named by the manifest's paths.
LEGACY_ROOT = "/srv/archive"
# The carrier with the most calls.
ERASED_CARRIER = 7001
# Calendar rule: weekends (ISO days 6 and 7) from 22:00 to 02:00 the next morning.
WINDOW_KIND = "WEEK"
WINDOW_DAYS = [6, 7]
WINDOW_START_S = 22 * 3600
WINDOW_STOP_S = 2 * 3600
WINDOWS_FROM = dt.date(2025, 6, 1)
WINDOWS_TO = dt.date(2025, 6, 30)
DUE_NOW_AT = dt.datetime(2025, 6, 1, 1, 0, tzinfo=dt.timezone.utc)
THROTTLE_PERIOD_S = 60
TIMELINE_FROM = dt.date(2022, 7, 1)
TIMELINE_TO = dt.date(2026, 12, 1)
FORECAST_HORIZON_DAYS = 90
TOP_K = 10
