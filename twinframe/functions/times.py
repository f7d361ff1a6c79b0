"""ISO 8601 timestamp parsing and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Regex fragments for an ISO date-time. The cast validates that the date exists.
_DATE = r"\d{4}-\d\d-\d\d"
_TO_MINUTE = r"T(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d{1,9})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d(?::[0-5]\d)?|18:00(?::00)?))"
_ZONE = r"\[[^\]]+\]"

_FULL_FORM = rf"^{_DATE}{_TO_MINUTE}{_SECONDS}{_OFFSET}\z"
_ANY_FORM = rf"(?i)^{_DATE}{_TO_MINUTE}(?:{_SECONDS})?(?:{_OFFSET}(?:{_ZONE})?)?\z"

# Month-day combinations that are valid in every year (excludes February 29).
_DAY_OF_ANY_YEAR = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)

# A match is a valid date-time with no further validation, but not every valid date-time matches.
GUARANTEED_VALID_DATE_TIME = rf"\d{{4}}-{_DAY_OF_ANY_YEAR}(?i:{_TO_MINUTE}(?:{_SECONDS})?(?:{_OFFSET}(?:\[[\w/]+\])?)?)"

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def timestamp_sql(text: str) -> str:
    """Build the SQL equivalent of `parse_timestamp` for a SQL expression.

    Spark's cast accepts bare dates, rejects times without seconds, and reads local times in the
    session time zone. Input is therefore validated and normalized to include seconds and an offset.
    """
    without_zone = f"translate(substring_index({text}, '[', 1), 'tz', 'TZ')"
    with_offset = rf"regexp_replace({without_zone}, r'T[\d:.]+$', '$0Z')"
    with_seconds = rf"regexp_replace({with_offset}, r'T\d\d:\d\d(?!:)', '$0:00')"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_FULL_FORM}' THEN {text}"
        f" WHEN {text} RLIKE r'{_ANY_FORM}' THEN {with_seconds} END AS TIMESTAMP)"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a string column of local, offset or zoned ISO date-times into timestamps.

    A missing offset means UTC, a `[zone]` after the offset is ignored, and fractional seconds
    are truncated to microseconds. Any other text returns null.
    """
    return expr(timestamp_sql(column))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )
