"""Default reporting period and cutoff times for the named queries."""

from datetime import UTC, datetime

# As-of time of the stored tables, and start time of the feeds.
PERIOD_END = datetime(2025, 7, 1, tzinfo=UTC)

# Time of the nightly run that ingests the feeds.
RUN_TIME = datetime(2025, 7, 15, 2, tzinfo=UTC)

# Bounds of the date-range query on the ledger.
RANGE_START = datetime(2025, 3, 10, 12, tzinfo=UTC)
RANGE_END = datetime(2025, 4, 9, 12, tzinfo=UTC)

# Flags raised before this time are already included in the stored monthly summary.
SUMMARY_BUILT_AT = datetime(2025, 5, 20, tzinfo=UTC)

# Train/test cutoff for the triage model: labels on earlier payments are training data, those on later ones test data.
TRAINING_END = datetime(2025, 5, 15, tzinfo=UTC)
