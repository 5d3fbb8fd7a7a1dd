"""Archived sales files written out again as the CSV files that landed each day."""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.files import new_file, open_folder

FIELDS = ["id_vente", "ville", "produit", "prix", "quantite"]


def land_sales_files(lines: DataFrame, landed: DataFrame, folder: str) -> list[str]:
    """Write every landed file to ``folder/<UTC day it landed>``; return the days.

    A file has its header as first line, then its lines in order, every value
    quoted and NULL as an empty field; without a positive size it is empty.  It is
    named by the readable part of the recorded name and its digest.  The tasks
    write the files themselves, so ``folder`` must be shared by all machines.
    """
    readable = F.substring(F.regexp_replace("file_name", "[^A-Za-z0-9]+", "-"), 1, 100)
    file = F.coalesce(F.concat(F.lit("f"), readable, F.lit("-"), F.md5("file_name")), F.lit("f"))
    files = landed.where("landed_at is not null").select(
        "file_name", "header", "size_bytes", F.to_date("landed_at").cast("string").alias("day"), file.alias("file"))
    filled = F.coalesce(F.col("size_bytes") > 0, F.lit(False))
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
              for c in FIELDS]
    first = files.select("day", "file", F.lit(None).cast("bigint").alias("line_no"),
                         F.when(filled, F.concat(F.coalesce("header", F.lit("")), F.lit("\n"))).otherwise("").alias("value"))
    rest = lines.join(files.where(filled), "file_name").select(
        "day", "file", "line_no", F.concat(F.concat_ws(",", *quoted), F.lit("\n")).alias("value"))

    def write(batches):
        filesystem, root = open_folder(folder)
        rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(3))))
        for (day, name), content in groupby(rows, lambda row: row[:2]):
            with new_file(filesystem, root, f"{day}/{name}.csv") as out:
                for *_, value in content:
                    out.write(value.encode())
        yield pa.RecordBatch.from_pydict({"done": [True]})

    days = [r.day for r in files.select("day").distinct().orderBy("day").collect()]
    filesystem, root = open_folder(folder)
    for name in ["_unfinished", *days]:
        filesystem.create_dir(f"{root}/{name}", recursive=True)
    (
        first.unionByName(rest).repartition("day", "file")
        .sortWithinPartitions("day", "file", F.col("line_no").asc_nulls_first())
        .select("day", "file", "value").mapInArrow(write, "done boolean")
        .write.format("noop").mode("overwrite").save()
    )
    return days
