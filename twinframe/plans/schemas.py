"""Jobs that infer, profile and validate document schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinframe.operators import inference, profiles
from twinframe.operators.documents import get_first_documents
from twinframe.operators.inference import DEFAULT_SAMPLE_SIZE, SchemaError, type_census
from twinframe.operators.schemas import save_schema
from twinframe.operators.twins import get_latest_twin_documents
from twinframe.sources.landing import read_table
from twinframe.storage import checkpoint


def schema_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths and types in twin documents across all exports.

    Type counts like these are the basis of all other schema jobs. Returns one row per path and type
    with the record count and first record id.
    """
    return _count_twin_field_types(spark, data_dir).withColumnRenamed(
        "first_seen", "first_record_id"
    )


def schema_sampled(
    spark: SparkSession,
    data_dir: str,
    sample: int = DEFAULT_SAMPLE_SIZE,
    schema_file: str | None = None,
) -> DataFrame:
    """Infer a schema from the first well-formed readings, without parsing the rest.

    Returns one row per field with its sibling index and the number of sampled records containing
    it. If `schema_file` is set, the schema is saved there for use with `load_schema`.
    """
    documents = get_first_documents(
        read_table(spark, data_dir, "reading_records"), sample
    )
    if documents.isEmpty():
        raise SchemaError("There are no records to infer a schema from")
    type_counts = _save_inferred_schema(type_census(documents), schema_file)
    return inference.number_siblings(type_counts).selectExpr(
        "path", "kind", "sibling", "n_records AS n_sampled"
    )


def schema_union_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sparsity of each property column in `typed_twins`.

    Returns one row per field, counting the latest twins with and without it and the models that
    use it.
    """
    return profiles.summarize_field_usage(_read_latest_twins(spark, data_dir))


def schema_merge_nested(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Describe the merged nested schema of the twin documents across all exports.

    Returns one row per field with its parent, key, depth, ordinal position and child count. If
    `schema_file` is set, the schema is saved there for use with `load_schema`.
    """
    return inference.describe_nested_fields(
        _save_inferred_schema(_count_twin_field_types(spark, data_dir), schema_file)
    )


def schema_split_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twin keys with conflicting types and the column that each type maps to.

    For example, consumers of `floor` need to know that some values are in `floor__1`. Returns one
    row per path and type with the column name, record count and first record id.
    """
    conflicts = inference.resolve_type_conflicts(
        _count_twin_field_types(spark, data_dir)
    )
    return conflicts.withColumnRenamed("first_seen", "first_record_id")


def schema_case_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys of the same twin object that differ only in case, such as `name` and `Name`.

    Spark resolves names case-insensitively, so all but the `first_path` get a suffix. Most
    collisions are typos that are better fixed at the source.
    """
    collisions = inference.find_case_collisions(
        _count_twin_field_types(spark, data_dir)
    )
    return collisions.withColumnRenamed("first_seen", "first_record_id")


def schema_unsupported_report(
    spark: SparkSession, data_dir: str, sample: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Find arrays and nulls in all three record tables; schema inference skips them by default.

    Returns record counts per table, path and type. Rows marked `in_sample` would cause inference
    to raise with `unsupported="fail"`.
    """
    reports = [
        profiles.find_unsupported_paths(
            read_table(spark, data_dir, table_name), sample
        ).select(lit(table_name).alias("source_table"), "*")
        for table_name in ("twin_records", "relationship_records", "reading_records")
    ]
    return reduce(DataFrame.union, reports)


def schema_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest twins of each model as a basis for declaring its schema.

    Returns one row per model, property path and type with the fraction of twins containing it and,
    for numeric fields, the minimum and maximum values.
    """
    return profiles.profile_models(_read_latest_twins(spark, data_dir))


def schema_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily schema drift in the readings, such as changes caused by firmware updates.

    Each row is a path and type that `appeared`, `vanished` or `returned` on a UTC day.
    """
    return profiles.detect_daily_schema_drift(
        read_table(spark, data_dir, "reading_records")
    )


def schema_sample_coverage(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1, 10, 30, 100)
) -> DataFrame:
    """Measure how well schemas inferred from different sample sizes cover the readings.

    Returns one row per sample size with counts of inferred fields, total scalar values, dropped
    values and affected records.
    """
    return profiles.compute_sample_coverage(
        read_table(spark, data_dir, "reading_records"), sizes
    )


def schema_model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive versions of each model.

    Returns one row per version and property path that was `added`, `removed` or `retyped`, based
    on the latest twin data rather than the model declarations.
    """
    return profiles.diff_model_versions(_read_latest_twins(spark, data_dir))


def twins_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each latest twin against the fields declared for its model in `model_fields`.

    Returns the `verdict`, counts of undeclared paths and type mismatches, and the first invalid
    path to fix. Missing properties are allowed.
    """
    model_fields = read_table(spark, data_dir, "model_fields")
    return profiles.validate_twins(_read_latest_twins(spark, data_dir), model_fields)


def _count_twin_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.count_record_types(read_table(spark, data_dir, "twin_records"))


def _read_latest_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_twin_documents(read_table(spark, data_dir, "twin_records"))


def _save_inferred_schema(type_counts: DataFrame, schema_file: str | None) -> DataFrame:
    if schema_file:
        type_counts = checkpoint(type_counts)
        schema = inference.schema_from_type_counts(
            inference.collect_type_counts(type_counts)
        )
        save_schema(type_counts.sparkSession, schema, schema_file)
    return type_counts
