"""Jobs that compute approximate statistics from samples and sketches, or train ML models."""

from pyspark.sql import DataFrame, SparkSession

from twinframe.functions import string_at
from twinframe.learning import readings, shapes
from twinframe.operators import estimates
from twinframe.operators.twins import (
    MODEL_PATH,
    get_latest_twin_documents,
    get_latest_twins,
    property_keys,
)
from twinframe.sources.landing import read_table
from twinframe.storage import StoredTable, checkpoint, new_folder


def approx_schema_census(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate reading counts per path and kind from a sample, avoiding the cost of a full profile.

    Unlike taking the first records, random sampling also finds keys introduced later. Very rare
    keys may be missed.
    """
    return estimates.estimate_type_counts(
        read_table(spark, data_dir, "reading_records"), fraction
    )


def approx_property_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per path and kind in the twin documents.

    Low cardinality suggests an enum or a partition column; very high cardinality suggests an
    identifier. The error is about 1%.
    """
    return estimates.estimate_cardinalities(read_table(spark, data_dir, "twin_records"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 99th percentiles of each metric per sensor model.

    These give normal ranges that are robust to outliers. Readings from unknown sensors are grouped
    under a null model.
    """
    twins = get_latest_twins(
        read_table(spark, data_dir, "twin_records"), model=string_at(MODEL_PATH)
    )
    records = read_table(spark, data_dir, "reading_records")
    return estimates.estimate_metric_quantiles(
        records, twins, {"p05": 0.05, "p50": 0.5, "p99": 0.99}
    )


def approx_active_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and weekly counts of sensors that reported a metric.

    A drop in either count indicates that sensors have stopped reporting. The error is about 1%.
    """
    return estimates.estimate_active_twins(
        read_table(spark, data_dir, "reading_records")
    )


def learn_twin_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing twin models from the properties present on each twin.

    The result also includes predictions for holdout twins alongside their actual model. The
    holdout accuracy, which indicates how reliable the predictions are, is written to `output_dir`.
    """
    twins = get_latest_twin_documents(read_table(spark, data_dir, "twin_records"))
    predictions = checkpoint(shapes.predict_models(twins))
    _write_report(shapes.holdout_accuracy(predictions), output_dir)
    return predictions


def learn_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 12,
) -> DataFrame:
    """Cluster the latest twins by their property keys to suggest a small set of dense tables.

    The columns each table would need are written to `output_dir` with their fill rates.
    """
    twins = get_latest_twins(
        read_table(spark, data_dir, "twin_records"), properties=property_keys()
    )
    clustered = shapes.cluster_shapes(twins.select("twin_id", "properties"), n_clusters)
    _write_report(shapes.summarize_cluster_properties(clustered), output_dir)
    return clustered.selectExpr(
        "twin_id", "size(properties) AS n_properties", "cluster_id"
    )


def learn_co2_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing CO2 values in the readings from the occupancy count.

    The result also includes predictions for holdout readings alongside their actual value. The
    holdout mean absolute error is written to `output_dir`.
    """
    predictions = readings.estimate_co2(read_table(spark, data_dir, "reading_records"))
    _write_report(readings.holdout_mae(predictions), output_dir)
    return predictions


def learn_sensor_drift(
    spark: SparkSession, data_dir: str, metric: str = "temperature"
) -> DataFrame:
    """Fit a linear trend of a metric over time for each sensor.

    A steep `slope_per_day` suggests that the sensor needs calibration. Sensors with fewer than ten
    readings or less than one day of data are excluded.
    """
    records = read_table(spark, data_dir, "reading_records")
    return readings.fit_trends(records, metric, min_points=10, min_days=1)


def _write_report(report: DataFrame, output_dir: str | None) -> None:
    spark = report.sparkSession
    StoredTable(spark, output_dir or new_folder(spark, "report")).replace(report)
