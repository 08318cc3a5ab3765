"""The load schedule replayed by the predefined queries. All other code takes run times as arguments."""

from datetime import datetime

RUN_TIMES = (datetime(2025, 5, 1), datetime(2025, 6, 1), datetime(2025, 7, 1))
FIRST_RUN, LAST_RUN = RUN_TIMES[0], RUN_TIMES[-1]
REPORT_DAY = LAST_RUN.date()
