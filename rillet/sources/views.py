"""Named views and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register a table under a name and query it with SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 5) -> None:
    """Print the schema and the first rows, untruncated."""
    df.printSchema()
    df.show(n, truncate=False)
