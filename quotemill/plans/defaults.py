"""Default dates, timestamps and benchmark symbol for jobs.

These fixed values make jobs reproducible when called from Python. The CLI uses the current time
for run timestamps and today's date instead.
"""

from datetime import UTC, date, datetime

# As-of date of the stored raw table and the timestamp of its snapshot run.
TABLE_DAY = date(2025, 3, 31)
SNAPSHOT_AT = datetime(2025, 3, 31, 22)

# Timestamp of the run that loads the latest documents.
REFRESH_AT = datetime(2025, 4, 25, 22)
REFRESH_DAY = REFRESH_AT.date()

# Timestamp for point-in-time history queries and the cutoff for archiving closed versions.
LOOK_BACK_AT = datetime(2025, 3, 10, 18, 51, 47)
ARCHIVE_CUTOFF = datetime(2025, 3, 1)

# Models are trained on data before these cutoffs and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 2, 1)
POOLED_TRAINING_CUTOFF = datetime(2025, 3, 17)

BENCHMARK = "ZZIDX.XQA"


def now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
