"""Sales warehouse: totals stored per load date, with one stored entry per city and per product.

``sales/load_date=<day>`` holds the totals of the files that landed that day;
``cities`` and ``products`` hold each name once, in its cleaned spelling.  Keys
are digests of those names, so they do not depend on the order of the loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import clean_text
from rillet.operators import sales as ops
from rillet.operators.common import money_sum
from rillet.plans.sales import saved
from rillet.session import run_folder
from rillet.sources.tables import read_table

ENTRIES = {"ville": "cities", "produit": "products"}
TOTALS = "ville_key string, produit_key string, line_count bigint, units bigint, revenue double, load_date date"


def daily_totals(clean: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines, units and revenue per load date, city and product, whatever the spelling of either."""
    days = landed.select("file_name", F.to_date("landed_at").alias("load_date"))
    names = {column: clean_text(F.col(column)) for column in ENTRIES}
    return clean.join(days, "file_name").withColumns(names).groupBy("load_date", *names).agg(
        F.count("*").alias("line_count"), F.sum("quantite").cast("bigint").alias("units"),
        money_sum(F.col("montant")).alias("revenue"))


def load_sales(lines: DataFrame, landed: DataFrame, root: str) -> None:
    """Load the accepted sales of all files in ``landed`` into the warehouse at ``root``.

    ``landed`` must list every file of the days it names: each of those days is
    replaced as a whole, also by nothing, and no other day changes.  Days may be loaded in any
    order and again, but by one load at a time.
    """
    spark = lines.sparkSession
    totals = saved(daily_totals(ops.with_amount(lines, landed), landed), run_folder(spark, "warehouse-load"))
    # Entries first: a load that fails in between leaves a name without sales, which its repetition finds.
    for column, table in ENTRIES.items():
        spark.createDataFrame([], "key string, name string").write.mode("ignore").parquet(f"{root}/{table}")
        names = totals.select(F.md5(column).alias("key"), F.col(column).alias("name")).distinct()
        names.join(spark.read.parquet(f"{root}/{table}"), "key", "left_anti").write.mode("append").parquet(f"{root}/{table}")
    # One row without a city stands for every day, so that a day without sales replaces its last load too.
    days = landed.select(F.to_date("landed_at").alias("load_date")).distinct()
    rows = totals.withColumns({f"{c}_key": F.md5(c) for c in ENTRIES}).drop(*ENTRIES).unionByName(days, allowMissingColumns=True)
    (rows.hint("rebalance", F.col("load_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(f"{root}/sales"))


def stored_sales(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every loaded day by the names of city and product."""
    found = spark.read.schema(TOTALS).parquet(f"{root}/sales").where("ville_key IS NOT NULL")
    for column, table in ENTRIES.items():
        names = spark.read.parquet(f"{root}/{table}").select(F.col("key").alias(f"{column}_key"), F.col("name").alias(column))
        found = found.join(names, f"{column}_key")
    return found.select("load_date", *ENTRIES, "line_count", "units", "revenue")


def sales_warehouse(spark, data_dir):
    """Load every landing day into a new warehouse; its totals per day, city and product."""
    root = run_folder(spark, "sales-warehouse")
    load_sales(read_table(spark, data_dir, "sales_landing"), read_table(spark, data_dir, "landed_files"), root)
    return stored_sales(spark, root)
