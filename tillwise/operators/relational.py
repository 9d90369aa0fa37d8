"""DataFrame helpers that accept SQL expressions as keyword arguments."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.sql import record

STORE_KEY = ["store_id"]
STORE_DAY_KEY = ["store_id", "report_date"]


def project(df: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select ``columns``, followed by each of ``exprs`` aliased to its keyword."""
    return df.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_columns_no_pushdown(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns like ``with_columns``, but block predicate pushdown on them.

    Use this for expensive expressions that are later filtered or joined on. Catalyst would inline
    them into each filter and push it down to the source. It doesn't do that with generator output,
    so here they are evaluated once per row.
    """
    passthrough_columns = [name for name in df.columns if name not in exprs]
    computed_struct = record({name: name for name in exprs})
    return project(df, *passthrough_columns, **exprs).selectExpr(
        *passthrough_columns, f"inline(array({computed_struct}))"
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates."""
    return df.groupBy(*keys).agg(*to_agg_columns(measures))


def to_agg_columns(measures: Mapping[str, str]) -> list:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in measures.items()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on_store(stores: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left join ``stores`` with DataFrames that have at most one row per store."""
    return reduce(lambda left, right: left.join(right, STORE_KEY, "left"), dfs, stores)


def explode_numbered_rows(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    row_specs: Sequence[Mapping[str, str]],
) -> DataFrame:
    """Explode each input row into one row per spec, numbered from 1 in column ``ord``.

    Fields missing from a spec are null. A spec with a ``when`` entry emits a row only if that
    condition is true, and the numbering stays consecutive.
    """
    fields = list(
        dict.fromkeys(name for spec in row_specs for name in spec if name != "when")
    )
    structs = [
        record({name: spec.get(name, "NULL") for name in fields}) for spec in row_specs
    ]
    array_expr = f"array({', '.join(structs)})"
    if any("when" in spec for spec in row_specs):
        conditions = (spec.get("when", "true") for spec in row_specs)
        conditional_structs = (
            f"if({condition}, {struct}, NULL)"
            for condition, struct in zip(conditions, structs)
        )
        array_expr = f"array_compact(array({', '.join(conditional_structs)}))"
    exploded = df.selectExpr(
        *passthrough_columns, f"posexplode({array_expr}) AS (place, item)"
    )
    return exploded.selectExpr(*passthrough_columns, "place + 1 AS ord", "item.*")
