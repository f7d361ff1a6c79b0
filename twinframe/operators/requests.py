"""Validate load request options using column expressions over the requests table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from twinframe.operators.inference import DEFAULT_SAMPLE_SIZE
from twinframe.sources.options import HTTPS_URL, REQUIRED_OPTIONS

# An integer from 1 to 100, with an optional plus sign and leading zeros.
_VALID_LIMIT_PATTERN = r"^\+?0*([1-9][0-9]?|100)\z"


def filter_by_datasets(requests: DataFrame, *datasets: str) -> DataFrame:
    """Return the requests (shards) that belong to the given datasets."""
    return requests.filter(col("dataset").isin(*datasets))


def option_value(name: str) -> Column:
    """Return the last non-null value for `name` in `load_options`, matched case-insensitively."""
    return expr(_option_sql(name))


def sample_size() -> Column:
    """Return the request's `limit` if valid, otherwise the default sample size."""
    return expr(f"coalesce({_limit_sql(_option_sql('limit'))}, {DEFAULT_SAMPLE_SIZE})")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return a `verdict` per request: `ok` or the first failed check. Credentials are excluded."""
    missing_sql = ", ".join(
        f"CASE WHEN {_option_sql(name)} IS NULL THEN '{name}' END"
        for name in REQUIRED_OPTIONS
    )
    options = requests.selectExpr(
        "scan_id",
        f"nullif(concat_ws(', ', {missing_sql}), '') AS missing_options",
        f"{_option_sql('endpoint')} AS endpoint",
        rf"trim(regexp_replace({_option_sql('query')}, r'\s+', ' ')) AS clean_query",
        f"coalesce({_option_sql('limit')}, '{DEFAULT_SAMPLE_SIZE}') AS limit_text",
    )
    verdict_sql = rf"""
        CASE WHEN missing_options IS NOT NULL THEN 'missing'
             WHEN endpoint NOT RLIKE r'^{HTTPS_URL}\z' THEN 'endpoint'
             WHEN clean_query = '' THEN 'query_empty'
             WHEN clean_query NOT RLIKE '(?i)^select' THEN 'query_start'
             WHEN clean_query NOT RLIKE '(?i)from (twins|relationships)' THEN 'query_from'
             WHEN limit_text NOT RLIKE r'{_VALID_LIMIT_PATTERN}' THEN 'limit'
             ELSE 'ok' END"""
    return options.selectExpr("*", f"{verdict_sql} AS verdict").selectExpr(
        "scan_id",
        "verdict",
        "missing_options",
        "CASE WHEN verdict = 'ok' THEN clean_query END AS clean_query",
        f"CASE WHEN verdict = 'ok' THEN {_limit_sql('limit_text')} END AS sample_limit",
    )


def _option_sql(name: str) -> str:
    entries = rf"filter(load_options, o -> o.name RLIKE r'(?i)^{name}\z' AND o.value IS NOT NULL)"
    return f"try_element_at({entries}, -1).value"


def _limit_sql(value_sql: str) -> str:
    return f"int(nullif(regexp_extract({value_sql}, r'{_VALID_LIMIT_PATTERN}', 1), ''))"
