"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Documents are aggregated into *cells*, one per combination of values. Iterative proportional fitting
(Deming and Stephan, 1940) then rakes the cell weights to each margin in turn. Weights are capped at
1 when computing margins, as in the truncated calibration of Deville and Särndal (1992), so the
results are sampling probabilities and no document is sampled more than once.
"""

import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from twinframe.llm.columns import join_findings, literal_dataframe
from twinframe.operators.keyed import lookup
from twinframe.storage import save_step

# Without a cap, the weight of a cell with too few tokens for its target would grow without bound.
_MAX_WEIGHT = 1e12


class TemperedShares(NamedTuple):
    """Shares proportional to `tokens ** exponent`: 1 keeps the distribution, 0 makes it uniform."""

    exponent: float


Target = TemperedShares | Mapping[str | None, float]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Add each document's calibrated sampling `probability` and a `sampled` flag.

    `docs` must have `doc_id`, `text`, `n_tokens` and each column named in `targets`. A target is
    either `TemperedShares` or a mapping from column values (as strings) to weights; omitted values
    get zero weight. In expectation, the sample contains `token_share` of all tokens, distributed
    according to the targets. A value with too few tokens for its target is sampled in full. If
    targets conflict, the last one takes precedence.

    Null is treated as a regular value. A document with a null or zero token count adds no weight
    and is sampled with its cell's probability; a value with no tokens at all is never sampled.
    Sampling hashes `seed`, id and text, so it is deterministic and duplicate rows get the same
    result.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a token share above 0 and at most 1"
        )
    cell_key = array(*(docs[name].cast("string") for name in targets))
    token_count = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
    cells = save_step(
        docs.select(cell_key.alias("key"), "n_tokens").groupBy("key").agg(token_count)
    )
    probabilities = rake(
        cells, list(targets.values()), token_share, tolerance, max_iterations
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    return join_findings(docs, cell_key, probabilities).withColumn(
        "sampled", uniform_draw < col("probability")
    )


def rake(
    cells: DataFrame,
    targets: list[Target],
    token_share: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Fit each cell's `probability`, given its `tokens` and a `key` with one value per target.

    Converges when an iteration's total absolute change in expected tokens is at most `tolerance`
    times the token budget. Cells stay in a DataFrame because there may be as many sources as web
    hosts.
    """
    token_budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    token_targets = [
        _compute_token_targets(cells, axis, target, token_budget)
        for axis, target in enumerate(targets)
    ]
    probability = least("weight", lit(1.0))
    cells = cells.withColumn("weight", lit(float(token_share)))
    for _ in range(max_iterations):
        cells = cells.withColumn("before", probability)
        for axis, axis_targets in enumerate(token_targets):
            # Materialize each fit: it reads the cells twice, so the plan would double per axis.
            cells = save_step(_fit_margin(cells, axis, axis_targets))
        token_delta = cells.agg(
            F.sum(F.abs(probability - cells.before) * cells.tokens)
        ).first()[0]
        if (token_delta or 0.0) <= tolerance * token_budget:
            break
    else:
        warnings.warn(
            f"The mix has not settled after {max_iterations} sweeps", stacklevel=2
        )
    return cells.select("key", probability.alias("probability"))


def _value(axis: int) -> Column:
    """Return a cell's value on one axis, wrapped in an array to make a null-safe join key."""
    return array(col("key")[axis]).alias("value")


def _compute_token_targets(
    cells: DataFrame, axis: int, target: Target, token_budget: float
) -> DataFrame:
    """Compute the target token count (`goal`) for each `value` of one axis."""
    token_totals = (
        cells.groupBy(_value(axis))
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    if isinstance(target, TemperedShares):
        shares = token_totals.select(
            "value", F.pow("tokens", target.exponent).alias("share")
        )
    else:
        if min(target.values(), default=0) < 0:
            raise ValueError("Target weights cannot be negative")
        rows = ({"value": [value], "share": share} for value, share in target.items())
        target_shares = literal_dataframe(
            cells.sparkSession, rows, "value ARRAY<STRING>, share DOUBLE"
        )
        shares = target_shares.join(token_totals, "value", "left_semi")
    shares = save_step(shares)
    total_share = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.select(
        "value", (shares.share * (token_budget / total_share)).alias("goal")
    )


def _fit_margin(cells: DataFrame, axis: int, axis_targets: DataFrame) -> DataFrame:
    """Scale cell weights by the ratio of target to expected tokens for each value of one axis."""
    cells = cells.withColumn("value", _value(axis))
    factors = (
        cells.unionByName(axis_targets, allowMissingColumns=True)
        .groupBy("value")
        .agg(
            expr(
                "coalesce(try_divide(max(goal), sum(tokens * least(weight, 1))), 0) AS factor"
            )
        )
    )
    scaled_weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    return (
        lookup(cells, factors, ["value"])
        .withColumn("weight", scaled_weight)
        .drop("value", "factor")
    )
