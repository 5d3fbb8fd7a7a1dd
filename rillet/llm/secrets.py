"""Secret scanning with a ledger of scanned blobs, in Spark SQL expressions only.

Every version of a text is named by the digest of its content.  The ledger
holds, per digest, the rule versions it was scanned with and what they found.
A run scans only the pairs of digest and rule version it has not seen, appends
them, and joins the findings back to every row that carries the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Between two lines of a key: white space, or the escapes of a key inside a string.
BREAK = r"(?:[\x20\t\r\n]|\\[rn])++"
#: A private key from its first line to its last.  A key cut off before its last line goes as far as
#: its lines of base64, of which the final one may be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BREAK}[A-Za-z-]++:\x20[^\r\n]*+)*+(?:{BREAK}[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
    rf"""(?:{BREAK}[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\"']))?)?""")

RULES = [
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 2, PRIVATE_KEY),
]
BASE_KINDS = ["assign", "access", "hex"]

FINDING = "struct<start:int,rank:int,kind:string,end:int>"
LEDGER = f"digest string, rules array<string>, findings array<{FINDING}>"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Findings of one rule: leftmost non-overlapping matches, with code point offsets.

    Spark has no function for the positions of all matches, but the pieces
    between them, alternating with the matches, add up to the text.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    step = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"))
    walked = F.aggregate(
        step, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FINDING}>").alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(
                F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.least,
                F.concat(acc["found"], F.array(F.struct(
                    (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(rank).alias("rank"),
                    F.lit(rule.kind).alias("kind"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"))))
            ).otherwise(acc["found"]).alias("found")),
        lambda acc: acc["found"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(F.array().cast(f"array<{FINDING}>"))


def scan(docs: DataFrame, rules: list[Rule] | None = None, ledger: str | None = None) -> DataFrame:
    """``docs`` with a column ``findings``: (start, rank, kind, end) by start, then rule order.

    ``ledger`` is the folder of the scanned-blob ledger; without one, a new
    ledger is started for this run.  Offsets count code points, ends are
    exclusive, and spans of different rules may overlap.  NULL reads as the
    empty text, which has no findings.  Repeated rows keep their place; a
    column of ``docs`` named ``findings`` is replaced.
    """
    spark, rules = docs.sparkSession, rules or RULES
    ledger = ledger or run_folder(spark, "secret-ledger")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    text = F.coalesce("text", F.lit(""))
    every = F.array(*[F.lit(r.key) for r in rules])

    seen = known.groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    blobs = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text")).dropDuplicates(["digest"])
    unseen = blobs.join(seen, "digest", "left").withColumn(
        "rules", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
    ).where(F.size("rules") > 0)
    unseen.select("digest", "rules", F.concat(*[
        F.when(F.array_contains("rules", r.key), spans(F.col("text"), r, k))
        .otherwise(F.array().cast(f"array<{FINDING}>")) for k, r in enumerate(rules)
    ]).alias("findings")).write.mode("append").parquet(ledger)

    kinds = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(k))])
    # A ledger row names the rule versions it was scanned with; findings of other versions are out of date.
    current = F.array(*[F.when(F.array_contains("rules", r.key), F.lit(r.kind)) for r in rules])
    wanted = F.filter("findings", lambda f: F.array_contains(F.array_compact(current), f["kind"]))
    found = spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0).groupBy("digest").agg(
        F.flatten(F.collect_list(wanted)).alias("findings"))
    # Two runs at one time can both scan a text, so the ledger may hold a finding twice.
    ordered = F.array_sort(F.array_distinct(F.transform(
        F.coalesce("f.findings", F.array().cast(f"array<{FINDING}>")), lambda f: F.struct(
            f["start"].alias("start"), kinds[f["kind"]].alias("rank"), f["kind"].alias("kind"), f["end"].alias("end")))))
    kept = [c for c in docs.columns if c != "findings"]
    rows = docs.select(F.struct(*kept).alias("row"), F.sha2(text, 256).alias("digest"))
    return rows.alias("d").join(found.alias("f"), "digest", "left").select("d.row.*", ordered.alias("findings"))


def described(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, or run of overlapping spans, replaced by ``mark``."""
    walked = F.aggregate(
        findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, f: F.struct(
            F.greatest(acc["at"], f["end"]).alias("at"),
            F.when(f["start"] >= acc["at"], F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, f["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"]).alias("out")))
    return F.when(F.size(findings) > 0, F.concat(
        walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))).otherwise(text)
