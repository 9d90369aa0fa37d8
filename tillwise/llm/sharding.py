"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented in pure Spark SQL.

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding
a shard moves a proportional share of the rows into it and moves none between existing shards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.llm.documents import settle
from tillwise.operators.relational import project
from tillwise.operators.skew import with_running_totals

# Multiplier of the paper's 64-bit linear congruential generator. Products fit in a 38-digit decimal.
_LCG_MULTIPLIER = 2862933555777941757
# A key takes about ln(num_shards) jumps; even with 2**31 shards, fewer than 1 in 1e50 exceed this.
_MAX_JUMPS = 128


def jump_hash_sql(key_expr: str, num_shards: int) -> str:
    """Build SQL for the zero-based shard of a 64-bit key, matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"Cannot make {num_shards} shards")

    def build_state_sql(shard: str, target: str, seed: str) -> str:
        next_seed = (
            f"cast(pmod({seed} * {_LCG_MULTIPLIER}BD + 1, {2**64}BD) AS decimal(20, 0))"
        )
        return (
            f"named_struct('shard', {shard}, 'target', {target}, 'seed', {next_seed})"
        )

    next_target = (
        f"bigint((walk.target + 1) * ({2**31}D / (walk.seed div {2**33} + 1)))"
    )
    return f"""aggregate(
        sequence(1, {min(num_shards, _MAX_JUMPS)}),
        {build_state_sql("0L", "0L", f"cast({key_expr} AS decimal(20, 0))")},
        (walk, _) -> if(walk.target < {num_shards}, {build_state_sql("walk.target", next_target, "walk.seed")}, walk),
        walk -> if(walk.target < {num_shards}, raise_error('A key is still jumping'), int(walk.shard))
    )"""


def assign_shards(
    df: DataFrame, key_column: str, num_shards: int, into: str = "shard"
) -> DataFrame:
    """Add or replace column ``into`` with each row's shard. Does not shuffle.

    An integral ``key_column`` is used as is; other types are hashed first. Rows with equal keys
    share a shard, and null keys go to shard 0. Empty input gives an empty result.
    """
    quoted_key = _quote_identifier(key_column)
    is_integral = isinstance(df.schema[key_column].dataType, IntegralType)
    key_expr = f"nvl2({quoted_key}, {'bigint' if is_integral else 'xxhash64'}({quoted_key}), 0L)"
    return df.withColumn(into, F.expr(jump_hash_sql(key_expr, num_shards)))


def assign_slots(sharded_df: DataFrame, key_column: str) -> DataFrame:
    """Add or replace column ``slot`` with a zero-based, gapless row number within each ``shard``.

    Rows are ordered by key, nulls first, then by row hash; duplicate rows get adjacent slots.
    Numbering is distributed over evenly sized ranges, even if all rows in a shard are identical.
    """
    keyed_df = project(
        sharded_df.drop("slot"),
        "shard",
        sort_key=_quote_identifier(key_column),
        content="xxhash64(string(struct(*)))",
        copy="monotonically_increasing_id()",
        row="struct(*)",
    )
    ranked_df = with_running_totals(
        settle(keyed_df), ["shard"], ["sort_key", "content", "copy"], rank="1L"
    )
    return project(ranked_df, "row.*", slot="rank - 1")


def write_shards(
    df: DataFrame, key_column: str, num_shards: int, output_dir: str
) -> DataFrame:
    """Write evenly sized Parquet files to ``shard=<n>`` partitions under a new directory.

    Rows are sharded with ``assign_shards``. Returns a DataFrame that reads the written files, which
    is empty if the input is empty.
    """
    sharded_df = assign_shards(df, key_column, num_shards).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
