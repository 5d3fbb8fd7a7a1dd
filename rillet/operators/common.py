"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``, each row evaluated once.

    A filter on a derived column is pushed below the projection that derives
    it, so an expensive parse would run twice (once to filter, once to
    project).  Emitting zero or one struct per row through ``inline`` (a
    generator, like a flat map) evaluates the derivation once.
    """
    empty = F.array().cast(f"array<{df.select(*columns).schema.simpleString()}>")
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(condition, one).otherwise(empty)))


def row_index(df: DataFrame, col: str, index_col: str = "index",
              partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2 ... in ascending ``col`` order (NULL first), distributed.

    Rows are range-partitioned and sorted; each partition numbers its own
    rows, and partition offsets come from a table with one row per
    partition.  No step gathers all rows into one task.  Range boundaries
    come from a sample, so the partitioned rows are checkpointed once and
    both the numbering and the offsets read the same assignment.
    """
    from rillet.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(col).asc_nulls_first()).withColumn(
        "_part", F.spark_partition_id()
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part").orderBy(F.col(col).asc_nulls_first())) - 1,
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(index_col)
    )


def dense_index(values: DataFrame, col: str, index_col: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2 ... in ascending order, distributed."""
    return row_index(values.select(col).distinct(), col, index_col, partitions)


def money_sum(c: Column) -> Column:
    """Sum of amounts as a double; NULL if there is none.

    Amounts that a decimal with ten places holds exactly are added as
    decimals, so ordinary money does not depend on row order; very large, very
    fine and infinite ones are added as doubles.
    """
    decimal = F.when(F.abs(c) < 1e15, c.cast("decimal(28,10)"))
    exact = F.coalesce(decimal.cast("double") == c, F.lit(False))
    zero = F.lit(0.0)
    return F.when(F.count(c) > 0, F.coalesce(F.sum(F.when(exact, decimal)).cast("double"), zero)
                  + F.coalesce(F.sum(F.when(~exact, c)), zero))


def rekey(df: DataFrame, key: Column) -> DataFrame:
    """Replace the record key of keyed records, e.g. with a station or the constant 'total'."""
    return df.withColumn("key", key)


def same_keys(keys: list[str], left: str, right: str) -> Column:
    """Equality of several columns of two aliased tables, NULL matching NULL."""
    return reduce(Column.__and__, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def exact_median(values: DataFrame, keys: list[str], value: str, accuracy: int = 1000) -> DataFrame:
    """(keys, n, median) of a column without NULL or NaN; the mean of the two middle values for even ``n``.

    A quantile sketch first gives two values close around the middle.  Those
    below are only counted and those between put in order, so a key with a
    large share of the rows never has more than a few hundredths of them in one
    task.  ``accuracy`` changes the work, not the result.
    """
    near = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy).alias("_q"))
    joined = values.alias("v").join(near.alias("m"), same_keys(keys, "v", "m")).select(
        *[f"v.{k}" for k in keys], "n", F.when(F.col(value) >= F.col("_q")[0], F.col(value)).alias("_value"), "_q")
    # NULL stands for everything below the first value; the second only ends the list.
    counts = joined.where(F.col("_value").isNull() | (F.col("_value") <= F.col("_q")[1])).groupBy(
        *keys, "n", "_value").agg(F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))
    at = lambda rank: F.min(F.when(F.col("_upto") >= F.expr(rank), F.col("_value")))
    return counts.withColumn("_upto", upto).groupBy(*keys, "n").agg(
        ((at("(n + 1) div 2") + at("n div 2 + 1")) / 2).alias("median"))
