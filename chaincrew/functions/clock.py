"""Kickoff times and durations. Timestamps are naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Local time uses a fixed UTC offset (no DST) so that night games don't roll over to the next date.
LOCAL_OFFSET_HOURS = -7

_ZONE_OFFSET = r"[+-](?:0\d|1[0-7]):[0-5]\d"
_ISO_8601 = rf"\A\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|{_ZONE_OFFSET})?)?\z"


def parse_utc_kickoff(column: str = "start_date") -> Column:
    """Parse an ISO 8601 string column to a UTC timestamp. Invalid values like ``TBD`` are null."""
    source_tz = f"concat('UTC', regexp_extract({column}, r'{_ZONE_OFFSET}$', 0))"
    parsed = (
        f"convert_timezone({source_tz}, 'UTC', try_cast({column} AS timestamp_ntz))"
    )
    return expr(f"if({column} RLIKE r'{_ISO_8601}', {parsed}, NULL)")


def parse_local_kickoff(
    column: str = "start_date", offset_hours: int = LOCAL_OFFSET_HOURS
) -> Column:
    """Parse the kickoff timestamp and convert it to local time."""
    return parse_utc_kickoff(column) + expr(f"INTERVAL '{offset_hours:d}' HOUR")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns, with microsecond precision."""
    return expr(f"cast({end_col} - {start_col} AS decimal(24, 6))")
