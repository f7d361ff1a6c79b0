"""Classify and cluster twins by property presence, ignoring property values.

Many twins share a shape (set of properties). Training and prediction therefore run on distinct
shapes weighted by twin count, which also guarantees identical results for identical shapes.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from twinframe.learning.holdout import is_training_row_sql
from twinframe.operators.flatten import flatten
from twinframe.operators.keyed import lookup
from twinframe.storage import checkpoint, save_step

# Additive smoothing pseudocount, so an unseen field never gives a model zero probability.
_SMOOTHING = 0.1

# The largest value Spark accepts for a size or an iteration count.
_NO_LIMIT = 2**31 - 1


def predict_models(twins: DataFrame) -> DataFrame:
    """Return `predicted_model` and `confidence` for unlabeled and held-out twins.

    Uses Bernoulli naive Bayes over the property paths and kinds from `get_latest_twin_documents`.
    Weights are stored in a DataFrame, so there is no limit on the number of models or fields.
    """
    # The document's root row is a field common to all shapes. It carries each model's base score.
    flattened = flatten(
        twins, ["twin_id", "model", "record_id"], properties_only=True, with_root=True
    )
    twin_shapes = checkpoint(
        flattened.groupBy(
            "twin_id", "model", expr(is_training_row_sql("model")).alias("trains")
        ).agg(expr("sort_array(collect_list(kind || path)) AS shape"))
    )
    inference_df = twin_shapes.filter("NOT trains").withColumn(
        "shape_id", xxhash64("shape")
    )
    fields = inference_df.dropDuplicates(["shape_id"]).selectExpr(
        "shape_id", "size(shape) - 1 AS n_fields", "explode(shape) AS field"
    )
    scores = (
        lookup(fields, _field_weights(twin_shapes.filter("trains")), ["field"])
        .groupBy("shape_id", "model")
        .agg(expr("sum(weight) + max(n_fields * unseen_weight) AS score"))
    )
    predictions = (
        scores.withColumn("best", F.max("score").over(Window.partitionBy("shape_id")))
        .groupBy("shape_id")
        .agg(
            expr("min(model) FILTER (WHERE best - score < 1e-9) AS predicted_model"),
            expr("1 / sum(exp(score - best)) AS confidence"),
        )
    )
    return lookup(inference_df, predictions, ["shape_id"], "left").select(
        "twin_id", "model", "predicted_model", "confidence"
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out twins and their prediction accuracy."""
    return predictions.selectExpr(
        "count(model) AS n_held_out", "avg(int(model = predicted_model)) AS accuracy"
    )


def cluster_shapes(twins: DataFrame, n_clusters: int, seed: int = 0) -> DataFrame:
    """Add `cluster_id` by running k-means on the keys present in each twin's `properties` array.

    Each key is a separate binary feature, and k-means runs until convergence.
    """
    twins = checkpoint(twins)
    shapes = save_step(twins.groupBy("properties").count())
    if min(shapes.count(), n_clusters) < 2:
        return twins.withColumn("cluster_id", lit(0))
    vectorizer = CountVectorizer(
        inputCol="properties", outputCol="features", vocabSize=_NO_LIMIT, binary=True
    )
    vectors = vectorizer.fit(shapes).transform(shapes)
    k_means = KMeans(
        k=n_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=_NO_LIMIT,
        seed=seed,
    )
    assignments = (
        k_means.fit(vectors).transform(vectors).select("properties", "cluster_id")
    )
    return lookup(twins, assignments, ["properties"])


def summarize_cluster_properties(clustered_twins: DataFrame) -> DataFrame:
    """Return the twin count and fill rate of each property in each cluster."""
    shapes = clustered_twins.groupBy("cluster_id", "properties").count()
    cluster_sizes = shapes.groupBy("cluster_id").agg(
        F.sum("count").alias("cluster_size")
    )
    return (
        shapes.selectExpr("cluster_id", "explode(properties) AS property", "count")
        .groupBy("cluster_id", "property")
        .agg(F.sum("count").alias("n_twins"))
        .join(cluster_sizes, "cluster_id")
        .selectExpr(
            "cluster_id", "property", "n_twins", "n_twins / cluster_size AS fill_rate"
        )
    )


def _field_weights(training_df: DataFrame) -> DataFrame:
    """Compute the log-odds weight of each observed model-field pair, relative to an unseen field."""
    field_counts = checkpoint(
        training_df.selectExpr("model", "explode(shape) AS field")
        .groupBy("model", "field")
        .count()
    )
    model_counts = field_counts.filter("field = 'object'").selectExpr(
        "model", "count AS n"
    )
    smoothing = f"{_SMOOTHING}D"
    log_probs = lookup(field_counts, model_counts, ["model"]).selectExpr(
        "*",
        f"ln((count + {smoothing}) / (n + 2 * {smoothing})) AS if_present",
        f"ln((n - count + {smoothing}) / (n + 2 * {smoothing})) AS if_absent",
        f"ln({smoothing} / (n + {smoothing})) AS unseen_weight",
    )
    base_scores = log_probs.groupBy(
        "model", lit("object").alias("field"), "unseen_weight"
    ).agg(expr("sum(if(field = 'object', ln(n), if_absent)) AS weight"))
    return base_scores.union(
        log_probs.filter("field <> 'object'").selectExpr(
            "model", "field", "unseen_weight", "if_present - if_absent - unseen_weight"
        )
    )
