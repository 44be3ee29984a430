"""Default time parameters for jobs.

Reports take their reference time as a parameter instead of reading the system clock, so reruns are reproducible.
These defaults describe the March 2025 reporting period.
"""

from datetime import UTC, datetime, timedelta

POLL_INTERVAL = timedelta(minutes=60)

PERIOD_START = datetime(2025, 3, 1, tzinfo=UTC)
PERIOD_END = datetime(2025, 4, 1, tzinfo=UTC)
REPORT_TIME = datetime(2025, 3, 31, tzinfo=UTC)
RUN_DEADLINE = REPORT_TIME - POLL_INTERVAL
UPDATE_LOG_START = datetime(2025, 3, 11, tzinfo=UTC)
WEEK_BEFORE_REPORT = REPORT_TIME - timedelta(days=7)
STALE_BEFORE = PERIOD_START - timedelta(days=1)
MATCH_TRAINING_END = datetime(2025, 2, 1, tzinfo=UTC)
