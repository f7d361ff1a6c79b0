"""Jobs that select twins and their properties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from twinframe.functions import string_at
from twinframe.graph.reach import model_family
from twinframe.operators import twins
from twinframe.operators.conform import build_flat_columns
from twinframe.operators.keyed import lookup
from twinframe.sources.landing import read_table

SITE_AND_PLANT_PROPERTIES = {
    "name": ("/name", "string"),
    "town": ("/address/town", "string"),
    "latitude": ("/address/geo/lat", "double"),
    "installed": ("/installed", "timestamp"),
    "online": ("/online", "boolean"),
    "mass_flow": ("/flow kg~1h", "double"),
    "measures_dust": ("/pm2.5", "boolean"),
}

SENSOR_PROPERTIES = {
    "name": ("/name", "string"),
    "serial": ("/serial", "string"),
    "installed": ("/installed", "timestamp"),
    "online": ("/online", "boolean"),
    "poll_interval": ("/interval", "string"),
}

EXAMPLE_IDS = (
    "building-main",
    "room-main",
    "sensor-main",
    "Gateway-Main",
    "no-such-twin",
)


def scan_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex table with each twin's latest etag, model, name and property count.

    Twins missing from later exports are still included. Use `typed_twins` to get one column per
    key instead.
    """
    columns = {
        **twins.identity_columns(),
        "n_properties": array_size(twins.property_keys()),
    }
    latest = twins.get_latest_twins(
        read_table(spark, data_dir, "twin_records"), **columns
    )
    return latest.select("twin_id", "record_id", "export_no", *columns)


def select_properties(
    spark: SparkSession,
    data_dir: str,
    properties: Mapping[str, tuple[str, str]] = SITE_AND_PLANT_PROPERTIES,
) -> DataFrame:
    """Flatten the latest twins to the selected `properties`, given as `{alias: (path, kind)}`.

    Returns one row per twin regardless of model, with nulls for missing properties.
    """
    return twins.select_twin_properties(
        read_table(spark, data_dir, "twin_records"), properties
    )


def select_property_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the metadata of the latest twins into one row per twin and property.

    Unlike the export time, `updated_at` shows when a value was last updated. It is null if the
    metadata has no timestamp.
    """
    return twins.get_property_updates(read_table(spark, data_dir, "twin_records"))


def filter_by_id(
    spark: SparkSession, data_dir: str, ids: Sequence[str] = EXAMPLE_IDS
) -> DataFrame:
    """Return the latest record for a small set of twins without parsing other twins' documents.

    ID matching is exact and case-sensitive. Unknown IDs return no rows.
    """
    columns = twins.identity_columns()
    matched = twins.get_twins_by_ids(
        read_table(spark, data_dir, "twin_records"), ids, **columns
    )
    return matched.select("twin_id", "record_id", *columns)


def filter_by_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "dtmi:example:estate:ClimateSensor;1",
    properties: Mapping[str, tuple[str, str]] = SENSOR_PROPERTIES,
) -> DataFrame:
    """Return the selected `properties` of twins whose latest record has exactly this model.

    Other versions and extensions of the model don't match; `filter_by_model_family` includes
    extensions.
    """
    records = read_table(spark, data_dir, "twin_records")
    return twins.get_twins_by_model(
        records, model, **build_flat_columns(properties)
    ).select("twin_id", *properties)


def filter_by_model_family(
    spark: SparkSession, data_dir: str, model: str = "dtmi:example:estate:Asset;1"
) -> DataFrame:
    """Return the latest twins whose model is or inherits from `model`, according to `twin_models`.

    `distance` is the number of inheritance steps from the twin's model to `model`.
    """
    family = model_family(read_table(spark, data_dir, "twin_models"), model)
    records = read_table(spark, data_dir, "twin_records")
    latest = twins.get_latest_twins(records, model=string_at(twins.MODEL_PATH))
    return lookup(latest, family, ["model"]).select("twin_id", "model", "distance")


def twins_freshness(
    spark: SparkSession, data_dir: str, stale_after_days: int = 90
) -> DataFrame:
    """Classify the latest record of each twin as `fresh`, `stale` or `unknown`.

    The most recent property update is compared with the twin's fetch time, so the result doesn't
    depend on when the job runs.
    """
    return twins.compute_freshness(
        read_table(spark, data_dir, "twin_records"), stale_after_days
    )


def twins_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from full exports, which contain only a snapshot of current state.

    Returns one row per twin, export and property path, with the `change_type` and the old and new
    kind. Differences in JSON formatting are ignored.
    """
    return twins.detect_property_changes(read_table(spark, data_dir, "twin_records"))
