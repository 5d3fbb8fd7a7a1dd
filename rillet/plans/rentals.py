"""Rental queries over a folder of tables, and the whole rentals job.

Each query function takes a session and the folder that holds
``rentals.parquet`` (every field as text, as exported) and returns a lazy
DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators import rentals as ops
from rillet.operators import station_network
from rillet.session import run_folder
from rillet.sources.csv import read_csv_strict
from rillet.sources.tables import read_table


def raw_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental export as stored: every field text."""
    return read_table(spark, data_dir, "rentals")


def typed_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental export with ids, age, duration, price and times typed."""
    return ops.type_rentals(raw_rentals(spark, data_dir))


def store_typed(typed: DataFrame, path: str) -> DataFrame:
    """Write the typed rentals once and return the stored copy, which every analysis can read.

    The write reads every column, so a malformed line fails the run before any
    analysis produces a result.
    """
    typed.write.mode("overwrite").parquet(path)
    return typed.sparkSession.read.schema(typed.schema).parquet(path)


def load_rentals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rental CSV export, type it and keep it for the analyses."""
    return store_typed(ops.type_rentals(read_csv_strict(spark, path)), run_folder(spark, "rentals"))


def rentals_load(spark, data_dir):
    """The typed rental table, one row per exported row, stored once for all analyses."""
    return store_typed(typed_rentals(spark, data_dir), run_folder(spark, "rentals"))


def rental_count(spark, data_dir):
    """Number of exported rentals, bad rows included."""
    return ops.rental_count(raw_rentals(spark, data_dir))


def total_revenue(spark, data_dir):
    """Sum of all prices, rounded half up to cents."""
    return ops.total_revenue(typed_rentals(spark, data_dir))


def long_rentals(spark, data_dir):
    """Rentals longer than 30 minutes, longest first."""
    return ops.long_rentals(typed_rentals(spark, data_dir))


def rentals_from_station(spark, data_dir):
    """Rentals starting at 'Station A' (exact text), in start-time order."""
    return ops.rentals_from(typed_rentals(spark, data_dir))


def rentals_by_station(spark, data_dir):
    """Rentals per start station, busiest first."""
    return ops.rentals_by_station(raw_rentals(spark, data_dir))


def avg_duration_by_station(spark, data_dir):
    """Mean duration per start station, rounded, longest first."""
    return ops.avg_duration_by_station(typed_rentals(spark, data_dir))


def top_station(spark, data_dir):
    """The busiest start station (one row; ties to the smaller name)."""
    return ops.top_station(raw_rentals(spark, data_dir))


def rental_start_hours(spark, data_dir):
    """Each rental with the UTC hour it started, by rental id."""
    return ops.rental_start_hours(typed_rentals(spark, data_dir))


def rentals_by_hour(spark, data_dir):
    """Rentals per UTC start hour across all days, busiest first."""
    return ops.rentals_by_hour(typed_rentals(spark, data_dir))


def top_morning_station(spark, data_dir):
    """The busiest start station between 07:00:00 and 12:59:59 UTC."""
    return ops.top_station_in_hours(typed_rentals(spark, data_dir))


def average_age(spark, data_dir):
    """Mean customer age over rentals, rounded to two decimals."""
    return ops.average_age(typed_rentals(spark, data_dir))


def rentals_by_gender(spark, data_dir):
    """Rentals per gender text, most frequent first."""
    return ops.rentals_by_gender(raw_rentals(spark, data_dir))


def rentals_by_age_group(spark, data_dir):
    """Rentals per age band, most frequent first."""
    return ops.rentals_by_age_group(typed_rentals(spark, data_dir))


def station_hour_counts(spark, data_dir):
    """Rentals per start station and UTC hour: each station's daily profile."""
    return ops.station_hour_counts(typed_rentals(spark, data_dir))


def revenue_by_station(spark, data_dir):
    """Rentals and revenue per start station."""
    return ops.revenue_by_station(typed_rentals(spark, data_dir))


def rentals_daily(spark, data_dir):
    """Rentals, revenue and mean duration per UTC day of start."""
    return ops.rentals_daily(typed_rentals(spark, data_dir))


def age_group_by_gender(spark, data_dir):
    """Rentals per gender and age band."""
    return ops.age_group_by_gender(typed_rentals(spark, data_dir))


def duration_quantiles_by_station(spark, data_dir):
    """Approximate median and 90th percentile of duration per station."""
    return ops.duration_quantiles_by_station(typed_rentals(spark, data_dir))


def rentals_typing_rejects(spark, data_dir):
    """Per typed column, present raw values and how many typing turns into NULL."""
    return ops.typing_rejects(raw_rentals(spark, data_dir))


# Every analysis of the rentals job, by name.
ANALYSES = {
    "rental_count": ops.rental_count,
    "long_rentals": ops.long_rentals,
    "rentals_from_station": ops.rentals_from,
    "total_revenue": ops.total_revenue,
    "rentals_by_station": ops.rentals_by_station,
    "avg_duration_by_station": ops.avg_duration_by_station,
    "top_station": ops.top_station,
    "rental_start_hours": ops.rental_start_hours,
    "rentals_by_hour": ops.rentals_by_hour,
    "top_morning_station": ops.top_station_in_hours,
    "average_age": ops.average_age,
    "rentals_by_gender": ops.rentals_by_gender,
    "rentals_by_age_group": ops.rentals_by_age_group,
}

# Those that follow from one summary of the table; the others list single rentals.
FROM_SUMMARY = {
    "rental_count": ops.from_summary("all", "rental_count"),
    "total_revenue": ops.from_summary("all", "total_revenue"),
    "rentals_by_station": ops.from_summary("start_station", "rental_count"),
    "avg_duration_by_station": ops.from_summary("start_station", "avg_duration_minutes"),
    "top_station": ops.from_summary("start_station", "rental_count", k=1),
    "rentals_by_hour": ops.from_summary("start_hour", "rental_count"),
    "top_morning_station": ops.from_summary("start_station", "rental_count", of="morning_count", k=1),
    "average_age": ops.from_summary("all", "average_age"),
    "rentals_by_gender": ops.from_summary("gender", "rental_count"),
    "rentals_by_age_group": ops.from_summary("age_group", "rental_count"),
}


def run_rentals_report(typed: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Type the export once, keep it as a table, then run and store every analysis.

    The typed table is written once to ``out_dir/typed`` (Parquet): the write
    reads every column, so a malformed input line fails the run before any
    analysis.  All counts, sums and means come from one further scan, whose
    result is kept in ``out_dir/summary``; the lists of single rentals scan only
    the columns they need.  Returns a manifest
    with one row per analysis: its name, its row count and where its rows
    were written.
    """
    spark = typed.sparkSession
    typed = store_typed(typed, f"{out_dir}/typed")
    summary = store_typed(ops.rental_summary(typed), f"{out_dir}/summary")
    rows = [(name, f"{out_dir}/{name}") for name in ANALYSES]

    def store(name: str, path: str) -> int:
        written = Observation()
        found = FROM_SUMMARY[name](summary) if name in FROM_SUMMARY else ANALYSES[name](typed)
        found.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return written.get["rows"]

    # The analyses are independent jobs; submitting them together lets the
    # scheduler run their stages side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = [pool.submit(store, name, path) for name, path in rows]
        manifest = [(name, done.result(), path) for (name, path), done in zip(rows, counts)]
    return spark.createDataFrame(manifest, "analysis string, row_count bigint, path string")


def rentals_report_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Whole rentals job from a CSV export: strict read, type, check, every analysis."""
    return run_rentals_report(ops.type_rentals(read_csv_strict(spark, path)), out_dir)


def rentals_report(spark, data_dir):
    """Whole rentals job over the exported table: type once, then every analysis."""
    return run_rentals_report(typed_rentals(spark, data_dir), run_folder(spark, "rentals-report"))


def rentals_by_end_station(spark, data_dir):
    """Rentals and mean duration per end station."""
    return ops.rentals_by_end_station(typed_rentals(spark, data_dir))


def station_flows(spark, data_dir):
    """Rentals, mean duration and revenue per pair of start and end stations."""
    return ops.station_flows(typed_rentals(spark, data_dir))


def weekly_station_revenue(spark, data_dir):
    """Rentals and revenue per start station and week."""
    return ops.weekly_station_revenue(typed_rentals(spark, data_dir))


def station_balance(spark, data_dir):
    """Departures, arrivals and net balance per station and UTC day."""
    return ops.station_balance(typed_rentals(spark, data_dir))


def bike_idle_time(spark, data_dir):
    """Per bike, the longest time between a return and its next rental, to find unused bikes."""
    return ops.bike_idle_time(typed_rentals(spark, data_dir))


def reconcile(typed: DataFrame, out_dir: str) -> DataFrame:
    """Merge repeated rentals and part the clean ones from those with a missing or reused id.

    ``out_dir/clean`` holds each clean rental once; ``out_dir/quarantine`` holds
    every version of a reused id, and rows without an id.  Returns both, with
    the number of copies and the status.
    """
    spark = typed.sparkSession
    judged = ops.with_id_status(store_typed(ops.merge_copies(typed), f"{out_dir}/merged"))
    judged.where("status = 'clean'").write.mode("overwrite").parquet(f"{out_dir}/clean")
    judged.where("status <> 'clean'").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(judged.schema).parquet(f"{out_dir}/clean", f"{out_dir}/quarantine")


def rentals_reconcile(spark, data_dir):
    """Every distinct rental with its copies, and whether its id is clean, reused or missing."""
    return reconcile(typed_rentals(spark, data_dir), run_folder(spark, "rentals-reconcile"))


def station_dwell(spark, data_dir):
    """Per end station, the median time bikes stay before their next rental, for rebalancing."""
    return ops.station_dwell(typed_rentals(spark, data_dir))


def station_demand_forecast(spark, data_dir):
    """Hourly demand per start station in the latest week, forecast from the weeks before, beside the counts."""
    return ops.demand_forecast(typed_rentals(spark, data_dir))


def bike_routes(spark, data_dir):
    """Chains of stations that at least 1% of the bikes ran through in successive rentals."""
    return station_network.common_routes(typed_rentals(spark, data_dir))


def station_long_run_share(spark, data_dir):
    """Each station's long-run share of all bikes beside its share of departures."""
    return station_network.long_run_shares(raw_rentals(spark, data_dir))
