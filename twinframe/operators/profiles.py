"""Profile document contents and compare them across models, days and declared schemas.

Rows with an empty path represent whole documents, so totals and per-field counts share one pass.
Window functions run only over the aggregated fields, never over raw records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lag,
    min_by,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StructType

from twinframe.functions import parse_timestamp, string_at, utc_day
from twinframe.functions.strict import (
    FIELD_KINDS,
    SCALAR_KINDS,
    UNSUPPORTED_KINDS,
    text_sql,
)
from twinframe.operators.documents import (
    distinct_shapes,
    extract_columns,
    get_first_documents,
)
from twinframe.operators.flatten import flatten
from twinframe.operators.inference import (
    DEFAULT_SAMPLE_SIZE,
    count_record_types,
    type_census,
)
from twinframe.operators.keyed import drop_copies, lookup
from twinframe.operators.schemas import as_schema, iter_fields
from twinframe.storage import checkpoint

_MODEL_VERSION = r"(?s)^(.*);([0-9]{1,9})\z"

# Value kinds accepted by each field kind. String fields also accept timestamp strings.
_ACCEPTED_KINDS_SQL = "if(kind = 'string', array('string', 'timestamp'), array(kind))"


def find_unsupported_paths(
    records: DataFrame, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Find paths containing arrays or nulls, and flag those that fail-fast inference would sample."""
    max_sampled_id = (
        get_first_documents(records, sample_size).agg(F.max("record_id")).scalar()
    )
    # JSON nulls and arrays always contain these tokens, so most documents can skip parsing.
    candidates = records.filter("contains(doc, 'null') OR contains(doc, '[')")
    return (
        count_record_types(candidates)
        .filter(f"kind IN {UNSUPPORTED_KINDS}")
        .withColumn("in_sample", col("first_seen") <= max_sampled_id)
        .withColumnRenamed("first_seen", "first_record_id")
    )


def build_loss_report(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Report the values that applying `schema` would drop, as `unknown_key` or `wrong_type`.

    JSON nulls and values preserved in a VARIANT column are not counted as lost.
    """
    fields_sql = ", ".join(
        f"struct({text_sql(field.path)}, '{field.kind}')"
        for field in iter_fields(as_schema(schema))
    )
    declared_sql = (
        f"CAST(array({fields_sql}) AS ARRAY<STRUCT<path: STRING, kind: STRING>>)"
    )
    accepts_value_sql = """
        CASE field.kind WHEN 'variant' THEN startswith(path || '/', field.path || '/')
                        WHEN 'string' THEN path = field.path AND kind IN ('string', 'timestamp')
                        ELSE path = field.path AND kind = field.kind END"""
    return (
        count_record_types(records)
        .filter(
            f"kind <> 'null' AND NOT exists({declared_sql}, field -> {accepts_value_sql})"
        )
        .selectExpr(
            "path",
            "kind",
            f"if(array_contains({declared_sql}.path, path), 'wrong_type', 'unknown_key') AS cause",
            "n_records",
            "first_seen AS first_record_id",
        )
    )


def profile_invalid_timestamps(records: DataFrame, path: str) -> DataFrame:
    """Group invalid timestamp strings at `path` by `form`, the text with digits masked as 9."""
    extracted = extract_columns(
        records.select("record_id", "doc"), text=string_at(path)
    )
    rejected = extracted.filter(
        col("text").isNotNull() & parse_timestamp("text").isNull()
    )
    return (
        drop_copies(rejected)
        .groupBy(regexp_replace("text", "[0-9]", "9").alias("form"))
        .agg(
            count("*").alias("n_records"),
            F.min("record_id").alias("first_record_id"),
            min_by("text", "record_id").alias("example"),
        )
    )


def compute_sample_coverage(
    records: DataFrame, sample_sizes: Sequence[int]
) -> DataFrame:
    """Measure total data loss under a schema inferred from the first N records, for each size N.

    Each value is tagged with the smallest sample size that covers it, so all sizes share one pass.
    """
    sample = get_first_documents(records, max(sample_sizes))
    fields = checkpoint(
        type_census(sample, ["row_no"]).filter(f"kind IN {FIELD_KINDS}")
    )
    min_sample_sizes = (
        fields.selectExpr(
            "path", f"explode({_ACCEPTED_KINDS_SQL}) AS kind", "first_seen"
        )
        .groupBy("path", "kind")
        .agg(F.min("first_seen").alias("needs"))
    )
    values = flatten(distinct_shapes(records), ["record_id", "n_records"])
    lost_counts_sql = ", ".join(
        f"count(*) - count_if(needs <= {size})" for size in sample_sizes
    )
    loss_by_shape = (
        lookup(
            values.filter(f"kind IN {SCALAR_KINDS}"),
            min_sample_sizes,
            ["path", "kind"],
            "left",
        )
        .groupBy("record_id", "n_records")
        .agg(count("*").alias("n_values"), expr(f"array({lost_counts_sql}) AS lost"))
    )
    reports_sql = ", ".join(
        f"""struct({size} AS sample_size,
                   count_if(first_seen <= {size}) AS n_fields,
                   coalesce(sum(n_records * n_values), 0) AS n_values,
                   coalesce(sum(n_records * lost[{i}]), 0) AS n_lost,
                   coalesce(sum(n_records) FILTER (WHERE lost[{i}] > 0), 0) AS n_records_hit)"""
        for i, size in enumerate(sample_sizes)
    )
    combined = loss_by_shape.unionByName(
        fields.select("first_seen"), allowMissingColumns=True
    )
    return combined.selectExpr(f"array({reports_sql}) AS reports").selectExpr(
        "inline(reports)"
    )


def detect_daily_schema_drift(records: DataFrame) -> DataFrame:
    """Find the days on which each (path, kind) pair `appeared`, `vanished` or `returned`.

    Each UTC day of `fetched_at` is compared with the most recent earlier day that has documents.
    """
    dated_records = records.withColumn("fetch_day", utc_day("fetched_at"))
    type_counts = checkpoint(
        count_record_types(dated_records, by=["fetch_day"], with_root=True)
    )

    def with_adjacent_days(df: DataFrame, prev_col: str, next_col: str) -> DataFrame:
        window = "OVER (PARTITION BY path, kind ORDER BY fetch_day)"
        return df.selectExpr(
            "*",
            f"lag(fetch_day) {window} AS {prev_col}",
            f"lead(fetch_day) {window} AS {next_col}",
        )

    days = with_adjacent_days(
        type_counts.filter("path = ''"), "day_before", "day_after"
    )
    daily_fields = with_adjacent_days(
        type_counts.filter("path <> ''"), "seen_before", "seen_after"
    )
    changes_sql = """
        inline(array(
            struct(fetch_day,
                   CASE WHEN seen_before IS NULL THEN 'appeared'
                        WHEN seen_before < day_before THEN 'returned' END AS change_type,
                   n_records),
            struct(day_after AS fetch_day,
                   if(seen_after <=> day_after, NULL, 'vanished') AS change_type,
                   0L AS n_records)))"""
    return (
        daily_fields.join(
            days.select("fetch_day", "day_before", "day_after"), "fetch_day"
        )
        .selectExpr("path", "kind", changes_sql)
        .filter("change_type IS NOT NULL")
        .select("fetch_day", "path", "kind", "change_type", "n_records")
    )


def profile_models(twins: DataFrame) -> DataFrame:
    """Compute the twin count, fill rate and numeric range per model, property path and kind."""
    twins_with_model = twins.filter("model IS NOT NULL")
    values = flatten(twins_with_model, ["model"], properties_only=True, with_root=True)
    profile = checkpoint(
        values.groupBy("model", "path", "kind").agg(
            count("*").alias("n_twins"),
            F.min("num_value").alias("min_value"),
            F.max("num_value").alias("max_value"),
        )
    )
    model_totals = profile.filter("path = ''").selectExpr("model", "n_twins AS n_all")
    return lookup(profile.filter("path <> ''"), model_totals, ["model"]).selectExpr(
        "model",
        "path",
        "kind",
        "n_twins",
        "n_twins / n_all AS fill_rate",
        "min_value",
        "max_value",
    )


def summarize_field_usage(twins: DataFrame) -> DataFrame:
    """List the fields across all models, with the number of twins and models that use each."""
    type_counts = _count_property_types(twins)
    total_twins = type_counts.filter("path = ''").agg(F.sum("n_twins")).scalar()
    return (
        type_counts.filter(f"path <> '' AND kind IN {FIELD_KINDS}")
        .groupBy("path", "kind")
        .agg(
            F.sum("n_twins").alias("n_twins"),
            count("model").alias("n_models"),
            F.min("model").alias("first_model"),
        )
        .withColumn("n_lacking", total_twins - col("n_twins"))
    )


def diff_model_versions(twins: DataFrame) -> DataFrame:
    """Return the property paths whose kinds differ between successive versions of a model."""
    type_counts = _count_property_types(
        twins.filter(col("model").rlike(_MODEL_VERSION))
    )
    model_name = regexp_extract("model", _MODEL_VERSION, 1)
    version = regexp_extract("model", _MODEL_VERSION, 2).cast("int")
    previous_model = lag("model").over(
        Window.partitionBy(model_name).orderBy(version, "model")
    )
    version_pairs = (
        type_counts.filter("path = ''")
        .select(col("model").alias("new_model"), previous_model.alias("old_model"))
        .filter("old_model IS NOT NULL")
        .selectExpr("*", "explode(array(old_model, new_model)) AS model")
    )
    change_type_sql = """
        CASE WHEN old_kinds IS NULL THEN 'added'
             WHEN new_kinds IS NULL THEN 'removed'
             ELSE 'retyped' END AS change_type"""
    return (
        lookup(
            type_counts.filter(f"path <> '' AND kind IN {FIELD_KINDS}"),
            version_pairs,
            ["model"],
        )
        .groupBy("new_model", "path", "old_model")
        .agg(
            _collect_model_kinds("old_model").alias("old_kinds"),
            _collect_model_kinds("new_model").alias("new_kinds"),
        )
        .filter("old_kinds IS DISTINCT FROM new_kinds")
        .selectExpr(
            "new_model", "path", "old_model", change_type_sql, "old_kinds", "new_kinds"
        )
    )


def with_coverage(values: DataFrame, model_fields: DataFrame) -> DataFrame:
    """Add a `covered` flag indicating whether each row's `model` declares its `path` and `kind`.

    The flag is null if the model does not declare the path. The empty path (the document root)
    is covered whenever the model itself is declared. Rows for JSON nulls are dropped.
    """
    fields = model_fields.selectExpr("model_id AS model", "path", "kind")
    declared = (
        fields.union(fields.selectExpr("model", "''", "'object'"))
        .selectExpr("model", "path", f"explode({_ACCEPTED_KINDS_SQL}) AS kind")
        .groupBy("model", "path")
        .agg(collect_set("kind").alias("accepted"))
    )
    return lookup(
        values.filter("kind <> 'null'"), declared, ["model", "path"], "left"
    ).selectExpr(*values.columns, "array_contains(accepted, kind) AS covered")


def validate_twins(twins: DataFrame, model_fields: DataFrame) -> DataFrame:
    """Validate each twin against its model.

    The `verdict` is `no_model`, `unknown_model`, `invalid` (with violation details) or `valid`.
    """
    values = flatten(twins, ["twin_id", "model"], properties_only=True, with_root=True)
    return (
        with_coverage(values, model_fields)
        .groupBy("twin_id", "model")
        .agg(
            expr("count_if(path = '' AND covered) > 0 AS known"),
            expr("count_if(covered IS NULL) AS n_undeclared"),
            expr("count_if(NOT covered) AS n_mistyped"),
            expr("min(path) FILTER (WHERE covered IS NOT TRUE) AS first_fault"),
        )
        .selectExpr(
            "twin_id",
            "model",
            """CASE WHEN model IS NULL THEN 'no_model'
                    WHEN NOT known THEN 'unknown_model'
                    WHEN first_fault IS NOT NULL THEN 'invalid'
                    ELSE 'valid' END AS verdict""",
            *(
                f"CASE WHEN known THEN {name} END AS {name}"
                for name in ("n_undeclared", "n_mistyped", "first_fault")
            ),
        )
    )


def _collect_model_kinds(model_column: str) -> Column:
    """Aggregate one model's kinds into a sorted, comma-separated string, or null if it has none."""
    kinds_sql = f"sort_array(collect_set(kind) FILTER (WHERE model = {model_column}))"
    return expr(f"nullif(concat_ws(',', {kinds_sql}), '')")


def _count_property_types(twins: DataFrame) -> DataFrame:
    values = flatten(twins, ["model"], properties_only=True, with_root=True)
    return checkpoint(
        values.groupBy("model", "path", "kind").agg(count("*").alias("n_twins"))
    )
