"""Default parameters for the named queries."""

from datetime import date, datetime, timezone

# Reference time for scheduled jobs. Always passed as a parameter so results are reproducible.
AS_OF = datetime(2026, 4, 6, 15, tzinfo=timezone.utc)
# The tenant that owns the walm account behind the raw walm log.
WALM_TENANT = "casa_lumerán"
FIRST_REPORT_DAY = date(2026, 3, 10)
LAST_REPORT_DAY = date(2026, 4, 6)
# Training cutoff: models train on examples that start before this time and score the rest.
TRAINING_END = datetime(2026, 3, 27, tzinfo=timezone.utc)
