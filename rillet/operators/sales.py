"""Daily sales files: file checks, typed lines with amounts, revenue breakdowns.

A landed file is accepted only as a whole: it must be non-empty, carry the
exact expected header, and every one of its lines must parse.  File
verdicts come from one partial aggregation of bad-line counts per file
(skew-safe: a huge file costs one row per task).  Lines meet the accepted
file names in a semi-join, whose kind Spark picks by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import plain_decimal, plain_integer
from rillet.operators.common import money_sum, row_index

# The exact header of a daily sales file.
EXPECTED_HEADER = "id_vente,ville,produit,prix,quantite"
RAW_COLUMNS = ["id_vente", "ville", "produit", "prix", "quantite"]
CLEAN_COLUMNS = ["id_vente", "ville", "produit", "prix", "quantite", "montant"]

# Report text: title and the rule under it.
REPORT_TITLE = "Rapport du pipeline Big Data"
REPORT_RULE = "=" * 28
AMOUNT_PATTERN = "0.0#"


def header_ok(header: Column) -> Column:
    return F.coalesce(header == EXPECTED_HEADER, F.lit(False))


def header_check(landed: DataFrame) -> DataFrame:
    return landed.select("file_name", header_ok(F.col("header")).alias("header_ok"))


def landing_manifest(landed: DataFrame, *more: str) -> DataFrame:
    """Landed files with their size and whether they hold anything, and further columns by name."""
    return landed.select("file_name", "size_bytes", (F.col("size_bytes") > 0).alias("usable"), *more)


class NoUsableFiles(RuntimeError):
    """Nothing has landed, or every landed file is empty."""


def require_usable(manifest: DataFrame) -> DataFrame:
    """Stop the run when no landed file exists or every one is empty."""
    if manifest.where(F.col("usable")).limit(1).count() == 0:
        raise NoUsableFiles("no usable landed sales file: nothing exists or every file is empty")
    return manifest


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``prix`` as double, ``quantite`` as bigint and a ``bad`` flag."""
    prix = plain_decimal(F.col("prix"))
    quantite = plain_integer(F.col("quantite"))
    return lines.withColumns(
        {"prix_d": prix, "quantite_l": quantite, "bad": prix.isNull() | quantite.isNull()}
    )


def file_verdicts(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed file: its first failing check (NULL when accepted) and its bad-line count."""
    return verdicts_of(typed_lines(lines), landed)


def verdicts_of(typed: DataFrame, landed: DataFrame) -> DataFrame:
    """``file_verdicts`` of lines that ``typed_lines`` has parsed."""
    bad_counts = (
        typed
        .groupBy("file_name")
        .agg(F.count_if(F.col("bad")).alias("bad_line_count"))
    )
    joined = landed.join(bad_counts, "file_name", "left").withColumn(
        "bad_line_count", F.coalesce(F.col("bad_line_count"), F.lit(0)).cast("bigint")
    )
    reason = (
        F.when(F.col("size_bytes") == 0, "empty_file")
        .when(~header_ok(F.col("header")), "bad_header")
        .when(F.col("bad_line_count") > 0, "bad_value")
    )
    return joined.select("file_name", reason.alias("reason"), "bad_line_count")


def rejected_files(lines: DataFrame, landed: DataFrame) -> DataFrame:
    return file_verdicts(lines, landed).where(F.col("reason").isNotNull())


def with_amount(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Typed lines of accepted files with ``montant = prix * quantite``."""
    typed = typed_lines(lines)
    return accepted_lines(typed, verdicts_of(typed, landed))


def accepted_lines(typed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``with_amount`` of lines that ``typed_lines`` has parsed, given the verdict on each file."""
    accepted = verdicts.where(F.col("reason").isNull()).select("file_name")
    return (
        typed.join(accepted, "file_name", "left_semi")
        .select(
            "file_name", "line_no", "id_vente", "ville", "produit",
            F.col("prix_d").alias("prix"),
            F.col("quantite_l").alias("quantite"),
            (F.col("prix_d") * F.col("quantite_l")).alias("montant"),
        )
    )


def revenue_by(clean: DataFrame, dim: str) -> DataFrame:
    """Unrounded sum of amounts per exact value of one dimension."""
    return clean.groupBy(dim).agg(money_sum(F.col("montant")).alias("revenue"))


def revenue_by_city_product(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ville", "produit").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantite").cast("bigint").alias("units"),
        money_sum(F.col("montant")).alias("revenue"),
    )


def breakdown(clean: DataFrame, dims: Sequence[str] = ("ville", "produit")) -> DataFrame:
    """Revenue per value of each dimension, from one scan with grouping sets.

    Rows are (section, label, revenue): section names the dimension.
    """
    grouped = clean.groupingSets([[d] for d in dims], *dims).agg(
        money_sum(F.col("montant")).alias("revenue"), F.grouping_id().alias("_gid")
    )
    n = len(dims)
    section = None
    label = None
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))  # only dimension i is grouped
        cond = F.col("_gid") == gid
        section = F.when(cond, d) if section is None else section.when(cond, d)
        label = F.when(cond, F.col(d)) if label is None else label.when(cond, F.col(d))
    return grouped.select(section.alias("section"), label.alias("label"), "revenue")


def report_line(label: Column, amount: Column) -> Column:
    """'<label> : <amount> DH', amount with one or two decimals, rounded half even."""
    return F.concat(
        F.coalesce(label, F.lit("")), F.lit(" : "),
        F.call_function("format_number", amount, F.lit(AMOUNT_PATTERN)), F.lit(" DH"),
    )


def revenue_report(clean: DataFrame, dims: Sequence[str] = ("ville", "produit")) -> DataFrame:
    """Revenue by each dimension in turn, as labelled rows with printable lines."""
    order = None
    for i, d in enumerate(dims):
        cond = F.col("section") == d
        order = F.when(cond, i) if order is None else order.when(cond, i)
    return (
        breakdown(clean, dims)
        .withColumn("line", report_line(F.col("label"), F.col("revenue")))
        .orderBy(order, F.col("label").asc_nulls_first())
    )


def report_text(revenue: DataFrame, dim: str = "ville") -> DataFrame:
    """The printed report: title, rule, blank line, then one line per group by label.

    Group lines are numbered in label order (NULL first) with a distributed
    row index, after the three heading lines.
    """
    spark = revenue.sparkSession
    head = spark.createDataFrame(
        [(1, REPORT_TITLE), (2, REPORT_RULE), (3, "")], "line_no int, line string"
    )
    body = row_index(revenue, dim, "_i").select(
        (F.col("_i") + 4).cast("int").alias("line_no"),
        report_line(F.col(dim), F.col("revenue")).alias("line"),
    )
    return head.unionByName(body)


def to_json_object(df: DataFrame, key: str, value: str) -> DataFrame:
    """Key-value rows as one JSON object, members sorted by key; NULL keys are left out.

    The object is a single row whose size grows with the number of keys.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return df.where(F.col(key).isNotNull()).agg(
        F.to_json(F.map_from_entries(entries)).alias("json")
    )


def from_json_object(text: DataFrame, key: str, value: str, value_type: str = "double",
                     col: str = "value") -> DataFrame:
    members = F.from_json(F.col(col), f"map<string,{value_type}>")
    return text.select(F.explode(members).alias(key, value))


# Date in a daily file name: ventes_YYYY-MM-DD_<shop>.csv
FILE_DATE_PATTERN = r"_(\d{4}-\d{2}-\d{2})_"


def landing_delay(landed: DataFrame) -> DataFrame:
    """Per landed file: the day in its name, the UTC day it landed and the delay in days."""
    day_text = F.regexp_extract("file_name", FILE_DATE_PATTERN, 1)
    file_date = F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).cast("date")
    landed_date = F.to_date("landed_at")
    return landed.select(
        "file_name",
        file_date.alias("file_date"),
        landed_date.alias("landed_date"),
        F.datediff(landed_date, file_date).alias("delay_days"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Accepted lines and unrounded revenue per day taken from the daily file's name."""
    day_text = F.regexp_extract("file_name", FILE_DATE_PATTERN, 1)
    day = F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).cast("date")
    return clean.groupBy(day.alias("sales_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("montant")).alias("revenue"),
    )
