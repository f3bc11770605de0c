"""Default values for job date parameters."""

from datetime import date

# Date of the library and catalog snapshots, and start date of the change feeds.
SNAPSHOT_DATE = date(2020, 6, 1)

# End date of the change feeds (exclusive).
FEED_END_DATE = date(2020, 9, 1)
