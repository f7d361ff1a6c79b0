"""Fit curves and linear trends to sensor readings, using aggregations that combine map-side."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from twinframe.functions.times import MICROS_PER_DAY
from twinframe.learning.holdout import is_training_row_sql
from twinframe.operators.documents import extract_columns
from twinframe.operators.keyed import drop_copies
from twinframe.operators.readings import metric_columns
from twinframe.storage import checkpoint

# Log-scale occupancy bins are about 3% wide, so fewer than 46,000 bins cover all doubles.
_LEVEL = "rint(32 * signum(people) * log1p(abs(people))) AS level"


def estimate_co2(records: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute `predicted_co2` for readings with an occupancy count and missing or held-out CO2.

    Predictions interpolate the median CO2 of each occupancy bin, so the fit can be nonlinear and is
    robust to outliers. Bins with fewer than `min_readings` readings are merged with adjacent bins.
    """
    readings = extract_columns(
        records.drop("fetched_at"), **metric_columns("people", "co2")
    )
    readings = checkpoint(
        drop_copies(readings.filter("people IS NOT NULL")).selectExpr("*", _LEVEL)
    )
    is_training = is_training_row_sql("co2")
    bin_stats = readings.groupBy("level").agg(
        expr("percentile_approx(people, 0.5) AS people"),
        expr(f"percentile_approx(co2, 0.5) FILTER (WHERE {is_training}) AS co2"),
        expr(f"count_if({is_training}) AS n"),
    )
    bins = sorted(bin_stats.collect())
    predicted = pa.nulls(len(bins), pa.float64())
    if knots := list(_compute_knots([row for row in bins if row.n], min_readings)):
        people, co2 = np.nan_to_num(knots).T
        predicted = np.nan_to_num(np.interp([row.people for row in bins], people, co2))
    bin_ids = pa.array([row.level for row in bins], pa.float64())
    curve = records.sparkSession.createDataFrame(
        pa.table([bin_ids, predicted], ["level", "curve"])
    )
    estimates = readings.filter(f"NOT {is_training}").join(broadcast(curve), "level")
    return estimates.selectExpr("record_id", "twin_id", "co2", "curve AS predicted_co2")


def holdout_mae(estimates: DataFrame) -> DataFrame:
    """Return one row with the number of held-out readings and their mean absolute error."""
    return estimates.selectExpr(
        "count(co2) AS n_held_out",
        "avg(abs(co2 - predicted_co2)) AS mean_absolute_error",
    )


def fit_trends(
    records: DataFrame, metric: str, min_points: int, min_days: int
) -> DataFrame:
    """Fit a least-squares line per sensor of `metric` against days since its first reading."""
    points = extract_columns(
        records.filter("twin_id IS NOT NULL"), y=metric_columns(metric)[metric]
    )
    days = f"unix_micros(fetched_at) / {MICROS_PER_DAY}"
    return (
        drop_copies(points.filter("y IS NOT NULL"))
        .groupBy("twin_id")
        .agg(
            expr("count(*) AS n_points"),
            expr(f"regr_slope(y, {days}) AS slope_per_day"),
            expr(
                f"avg(y) - regr_slope(y, {days}) * (avg({days}) - min({days})) AS intercept"
            ),
            expr("unix_micros(max(fetched_at)) - unix_micros(min(fetched_at)) AS span"),
        )
        .filter(f"n_points >= {min_points} AND span >= {min_days * MICROS_PER_DAY}")
        .drop("span")
    )


def _compute_knots(bins: list[Row], min_readings: int) -> Iterator[tuple[float, float]]:
    """Group adjacent bins to reach `min_readings` and yield one `(people, co2)` knot per group.

    Each knot is the bin with the group's median CO2, weighted by reading count.
    """
    group, n_remaining = [], sum(row.n for row in bins)
    for row in bins:
        group.append(row)
        n_remaining -= row.n
        if (
            not n_remaining
            or min(n_remaining, sum(member.n for member in group)) >= min_readings
        ):
            group.sort(key=lambda member: member.co2)
            cumulative_counts = np.cumsum([member.n for member in group])
            median_bin = group[
                cumulative_counts.searchsorted(cumulative_counts[-1] / 2)
            ]
            yield median_bin.people, median_bin.co2
            group = []
