"""Helpers for building and checking small test DataFrames. All text is synthetic."""

import operator
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def table(
    spark, rows: Iterable[tuple], schema_ddl: str = TEXT_SCHEMA, clashing: str = ""
):
    """Create a multi-partition DataFrame, adding a string column for each name in `clashing`."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [f"'extra' AS {name}" for name in clashing.split()]
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, for comparison with `sort_rows` output."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return (ID, degree, component ID, is representative) for each row.

    Each connected component is identified and represented by its minimum ID.
    """
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    component_ids, changed = list(ids), True
    while changed:
        changed = False
        for node in nodes:
            for other in neighbours[node]:
                if component_ids[other] < component_ids[node]:
                    component_ids[node], changed = component_ids[other], True
    return sort_rows(
        zip(
            ids,
            map(len, neighbours),
            component_ids,
            map(operator.eq, ids, component_ids),
        )
    )


def has_python_operator(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
