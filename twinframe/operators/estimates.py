"""Approximate statistics from samples and sketches, at a fixed cost per group of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from twinframe.functions import double_at, members_at, utc_day
from twinframe.functions.pointers import ROOT
from twinframe.functions.strict import SCALAR_KINDS, VALUE_COLUMNS
from twinframe.operators.documents import readable
from twinframe.operators.flatten import flatten
from twinframe.operators.inference import count_record_types
from twinframe.operators.keyed import lookup
from twinframe.operators.readings import DATA_PATH, metric_values

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def estimate_type_counts(
    records: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate record counts per path and kind from a random `fraction` of the records.

    Sampling hashes the record id, so duplicates are kept or dropped together and the sample is
    deterministic across retries and reruns. Unsampled records are neither shuffled nor parsed.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1; got {fraction}")
    uniform_hash = f"shiftrightunsigned(xxhash64({seed}, record_id), 11) / {2**53}"
    counts = count_record_types(records.filter(f"{uniform_hash} < {fraction}"))
    return counts.selectExpr(
        "path", "kind", f"bigint(rint(n_records / {fraction}D)) AS n_estimate"
    )


def estimate_cardinalities(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct values per path and scalar kind."""
    values = flatten(readable(records)).filter(f"kind IN {SCALAR_KINDS}")
    sketch = hll_sketch_agg(xxhash64(*VALUE_COLUMNS.values()), _SKETCH_BITS)
    return values.groupBy("path", "kind").agg(
        hll_sketch_estimate(sketch).alias("n_distinct")
    )


def estimate_metric_quantiles(
    records: DataFrame, twins: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count and one column per approximate quantile, by model and metric."""
    values = lookup(
        metric_values(records), twins.select("twin_id", "model"), ["twin_id"], "left"
    )
    estimates = percentile_approx("number", list(quantiles.values()), _RANK_ACCURACY)
    quantile_exprs = [f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)]
    return (
        values.groupBy("model", "metric")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .selectExpr("model", "metric", "n_values", *quantile_exprs)
    )


def estimate_active_twins(records: DataFrame) -> DataFrame:
    """Estimate how many sensors reported a metric per UTC day and trailing 7-day window.

    Readings are aggregated into one sketch per day, and each window unions seven daily sketches.
    """
    members = readable(records.filter("twin_id IS NOT NULL")).select(
        "twin_id", utc_day("fetched_at").alias("day"), explode(members_at(DATA_PATH))
    )
    daily_sketches = (
        members.filter(double_at(ROOT, "value").isNotNull())
        .groupBy("day")
        .agg(hll_sketch_agg(xxhash64("twin_id"), _SKETCH_BITS).alias("sketch"))
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(date_add("day", "days_later").alias("fetch_day"))
        .agg(
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_later = 0) AS n_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_week"),
        )
        .filter("n_day IS NOT NULL")
        .withColumn("n_week", greatest("n_day", "n_week"))
    )
