"""Sales queries and the two whole sales jobs over a folder of tables.

``sales_landing`` holds the data lines of landed daily files (fields as
text) and ``landed_files`` one row per landed file with its header line and
byte size.  The jobs write their zones, results and reports under one
output folder taken from the session's checkpoint root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import sales as ops
from rillet.session import run_folder
from rillet.sources.csv import read_csv_by_name, read_zone_csv, write_zone_csv
from rillet.sources.files import exact_headers, list_files, require_dataset, require_header
from rillet.sources.landing import land_sales_files
from rillet.sources.tables import read_table

CLEAN_SCHEMA = (
    "id_vente string, ville string, produit string, prix double, quantite bigint, montant double"
)
RAW_ZONE_COLUMNS = ["file_name", "line_no"] + ops.RAW_COLUMNS


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "sales_landing")


def _landed(spark, data_dir):
    return read_table(spark, data_dir, "landed_files")


def _clean(spark, data_dir):
    return ops.with_amount(_lines(spark, data_dir), _landed(spark, data_dir))


# --- writers and readers of the zones ------------------------------------------------

def saved(df: DataFrame, path: str) -> DataFrame:
    """Store a result as Parquet, replacing the last run's, and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clean_zone(clean: DataFrame, path: str) -> None:
    """Write accepted lines with amounts as the clean zone, in fixed column order."""
    write_zone_csv(clean, path, ops.CLEAN_COLUMNS)


def read_clean_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean zone back with its declared schema."""
    return read_zone_csv(spark, path, CLEAN_SCHEMA)


def write_result_json(df: DataFrame, key: str, value: str, path: str) -> None:
    """Save key-value rows as a single JSON object in one text file; non-ASCII stays as is."""
    ops.to_json_object(df, key, value).coalesce(1).write.mode("overwrite").text(path)


def read_result_json(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Load a saved JSON object back as key-value rows."""
    return ops.from_json_object(spark.read.text(path, wholetext=True), key, value)


def write_report(lines: DataFrame, path: str) -> None:
    """Write numbered report lines, in order, as one text file."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


# --- batch queries -------------------------------------------------------------------

def landing_manifest(spark, data_dir):
    """Landed files with size and whether usable; fails when none is usable."""
    return ops.require_usable(ops.landing_manifest(_landed(spark, data_dir)))


def header_check(spark, data_dir):
    """Whether each landed file's header is exactly the expected column list."""
    return ops.header_check(_landed(spark, data_dir))


def rejected_sales_files(spark, data_dir):
    """Landed files that fail a check, with the first reason and bad-line count."""
    return ops.rejected_files(_lines(spark, data_dir), _landed(spark, data_dir))


def sales_with_amount(spark, data_dir):
    """Typed lines of accepted files with montant = prix * quantite."""
    return _clean(spark, data_dir)


def revenue_by_city(spark, data_dir):
    """Unrounded revenue per city over accepted files."""
    return ops.revenue_by(_clean(spark, data_dir), "ville")


def revenue_by_product(spark, data_dir):
    """Unrounded revenue per product over accepted files."""
    return ops.revenue_by(_clean(spark, data_dir), "produit")


def revenue_by_city_product(spark, data_dir):
    """Lines, units and revenue per city and product."""
    return ops.revenue_by_city_product(_clean(spark, data_dir))


def revenue_report(spark, data_dir):
    """Revenue by city then by product, as labelled report rows with printable lines."""
    return ops.revenue_report(_clean(spark, data_dir))


def revenue_report_text(spark, data_dir):
    """The printed report, written as a text file; returns its numbered lines."""
    out = run_folder(spark, "sales-report")
    lines = ops.report_text(ops.revenue_by(_clean(spark, data_dir), "ville"))
    lines = saved(lines, f"{out}/lines")
    write_report(lines, f"{out}/report")
    return lines


def revenue_json_roundtrip(spark, data_dir):
    """Revenue per city saved as one JSON object, then read back as rows."""
    path = f"{run_folder(spark, 'sales-json')}/revenue_by_city"
    write_result_json(ops.revenue_by(_clean(spark, data_dir), "ville"), "ville", "revenue", path)
    return read_result_json(spark, path, "ville", "revenue")


def sales_clean_zone(spark, data_dir):
    """Write the clean zone (replacing any previous contents) and read it back."""
    path = f"{run_folder(spark, 'sales-clean')}/clean"
    write_clean_zone(_clean(spark, data_dir), path)
    return read_clean_zone(spark, path)


# --- whole jobs ----------------------------------------------------------------------

def run_sales_etl(lines: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Land, check, derive, aggregate and report one day's sales files.

    Writes under ``root``: ``typed`` (landed lines, parsed once for all later
    steps), ``raw`` (the same as they landed), ``manifest`` (file, byte
    size and, if ``landed`` has it, path), ``verdicts`` (every file's first failing check, if any),
    ``quarantine`` (rejected files with reason), ``clean``
    (accepted lines with amounts, replaced on every run), ``revenue`` (per
    city), ``revenue_by_city`` (the same as one JSON object) and ``report`` (text).  Stops when no usable file
    exists.  Returns revenue per city computed from the clean zone.
    """
    spark = lines.sparkSession
    manifest = ops.landing_manifest(landed, *{"path"}.intersection(landed.columns))
    manifest.write.mode("overwrite").parquet(f"{root}/manifest")
    ops.require_usable(spark.read.parquet(f"{root}/manifest"))
    typed = saved(ops.typed_lines(lines), f"{root}/typed")
    # The raw zone and the file verdicts (one per landed file, stored so that the
    # quarantine and the clean zone both read them) are independent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        raw = pool.submit(write_zone_csv, typed, f"{root}/raw", RAW_ZONE_COLUMNS)
        verdicts_done = pool.submit(
            lambda: ops.verdicts_of(typed, landed).write.mode("overwrite").parquet(f"{root}/verdicts")
        )
        raw.result()
        verdicts_done.result()
    verdicts = spark.read.parquet(f"{root}/verdicts")
    verdicts.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    write_clean_zone(ops.accepted_lines(typed, verdicts), f"{root}/clean")
    clean = read_clean_zone(spark, f"{root}/clean")
    revenue = saved(ops.revenue_by(clean, "ville"), f"{root}/revenue")
    write_result_json(revenue, "ville", "revenue", f"{root}/revenue_by_city")
    loaded = read_result_json(spark, f"{root}/revenue_by_city", "ville", "revenue")
    write_report(ops.report_text(loaded), f"{root}/report")
    return revenue


def sales_etl(spark, data_dir):
    """The whole daily sales job; returns revenue per city."""
    root = run_folder(spark, "sales-etl")
    return run_sales_etl(_lines(spark, data_dir), _landed(spark, data_dir), root)


def run_sales_breakdown(clean: DataFrame, root: str) -> DataFrame:
    """Revenue by city and by product from one validated clean table, in one scan.

    Saves each breakdown as a JSON object and one merged text report; returns
    the (section, label, revenue) rows.
    """
    rows = saved(ops.breakdown(clean), f"{root}/revenue")
    for dim in ("ville", "produit"):
        part = rows.where(F.col("section") == dim)
        write_result_json(part, "label", "revenue", f"{root}/revenue_by_{dim}")
    report = rows.select(
        F.when(F.col("section") == "ville", 0).otherwise(1).alias("s"),
        F.col("label"),
        ops.report_line(F.col("label"), F.col("revenue")).alias("line"),
    ).orderBy("s", F.col("label").asc_nulls_first())
    report.select("line").coalesce(1).write.mode("overwrite").text(f"{root}/report")
    return rows


def sales_breakdown(spark, data_dir):
    """Revenue by city and by product from one validated clean table."""
    root = run_folder(spark, "sales-breakdown")
    write_clean_zone(_clean(spark, data_dir), f"{root}/clean")
    return run_sales_breakdown(read_clean_zone(spark, f"{root}/clean"), root)


def read_landed_csv(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Data lines and landed files of a folder of daily CSV files, as ``run_sales_etl`` takes them.

    Stops when the folder is missing or holds no data.  Fields are bound by
    position, because files with another header are rejected later as a whole;
    they may hold line breaks, and an empty field is empty text.  ``line_no``
    rises within a file but leaves gaps.
    """
    name = lambda path: F.element_at(F.split(path, "/"), -1).alias("file_name")
    listed = list_files(spark, source).select(name("path"), "size_bytes", "path")
    ops.require_usable(ops.landing_manifest(listed))
    landed = listed.join(exact_headers(spark, source).select(name("path"), "header"), "file_name", "left")
    lines = (
        spark.read.schema(", ".join(f"{c} string" for c in ops.RAW_COLUMNS))
        .option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n").csv(source)
        .select(name("_metadata.file_path"), F.monotonically_increasing_id().alias("line_no"), *ops.RAW_COLUMNS)
    )
    return lines.na.fill("", ops.RAW_COLUMNS), landed


def sales_etl_from_csv(spark: SparkSession, source: str, root: str) -> DataFrame:
    """The whole daily sales job over a folder of landed CSV files; returns revenue per city."""
    return run_sales_etl(*read_landed_csv(spark, source), root)


def run_sales_days(spark: SparkSession, landing: str, root: str, days: list[str],
                   parallel_runs: int = 8) -> DataFrame:
    """One run of the sales job per day, each over the CSV files in ``landing/<day>``.

    A run writes under ``root/run_date=<day>`` alone, so repeating a day replaces
    that day only.  A day without usable files fails alone; ``root/runs`` holds the
    outcome of each day of this call.  Returns revenue per day and city.
    """
    def run(day: str) -> tuple[str, str | None]:
        try:
            sales_etl_from_csv(spark, f"{landing}/{day}", f"{root}/run_date={day}")
        except (FileNotFoundError, ops.NoUsableFiles) as e:
            return day, str(e)
        return day, None

    # Days are independent; side by side, small ones do not wait for each other.
    with ThreadPoolExecutor(max_workers=parallel_runs) as pool:
        outcomes = list(pool.map(run, days))
    spark.createDataFrame(outcomes, "run_date string, error string").write.mode("overwrite").parquet(f"{root}/runs")
    done = [f"{root}/run_date={day}/revenue" for day, error in outcomes if error is None]
    revenue = "ville string, revenue double, run_date date"
    if not done:
        return spark.createDataFrame([], revenue).select("run_date", "ville", "revenue")
    return spark.read.schema(revenue).option("basePath", root).parquet(*done).select("run_date", "ville", "revenue")


def sales_daily_runs(spark, data_dir):
    """Revenue per city of each day's run over the CSV files that landed that day."""
    root = run_folder(spark, "sales-days")
    days = land_sales_files(_lines(spark, data_dir), _landed(spark, data_dir), f"{root}/landing")
    return run_sales_days(spark, f"{root}/landing", f"{root}/runs", days)


def sales_breakdown_from_csv(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Revenue by city and by product from CSV files already validated.

    Nothing is set aside here: a wrong header or a bad value stops the run.
    """
    require_dataset(spark, source)
    require_header(spark, source, ops.RAW_COLUMNS)
    typed = ops.typed_lines(read_csv_by_name(spark, source).na.fill(""))
    bad = F.raise_error(F.concat(F.lit("bad price or quantity in sale "), F.col("id_vente")))
    amount = F.when(F.col("bad"), bad).otherwise(F.col("prix_d") * F.col("quantite_l"))
    return run_sales_breakdown(typed.withColumn("montant", amount), root)


def landing_delay(spark, data_dir):
    """Per landed file, the day in its name, the day it landed and the delay."""
    return ops.landing_delay(_landed(spark, data_dir))


def daily_sales_revenue(spark, data_dir):
    """Accepted lines and revenue per day of the daily files, the sales trend over time."""
    return ops.daily_revenue(_clean(spark, data_dir))
