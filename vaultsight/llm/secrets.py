"""Find secrets in every version of every text, scanning no content twice.

Each distinct text is a blob, named by its SHA-256 hash. A ledger holds which
blobs were scanned by which version of each rule, with the findings. A scan
reads only blobs and rules that the ledger lacks, adds them to it, and joins the
findings back to all rows with that content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder
from vaultsight.plans.storage import committed_children, new_version_name
from vaultsight.sources import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java regular expression, and the shortest value of one of its groups.

    A change of the pattern or length needs a new version.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

_LEDGER = "blob binary, kind string, version int, spans array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of each match in code points, end exclusive.

    The lengths of the matches, and of the pieces between them, give their
    positions. They are added up in slices of about the square root of their
    number, as every step of adding up copies the positions found before.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda texts: F.transform(texts, F.length)
    parts = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                         lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("match"),
                         lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"))
    span = "struct<start:int,end:int,size:int>"
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["size"].alias("size"))

    def add_up(items: Column, kind: str, end_and_new: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
        def add(found: Column, item: Column) -> Column:
            end, new = end_and_new(found["at"], item)
            return F.struct(end.alias("at"), F.concat(found["spans"], F.array(new)).alias("spans"))
        return F.aggregate(items, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans")), add)

    def one(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        return end, F.struct(start.alias("start"), end.alias("end"), part["value"].alias("size"))

    def in_slices(parts: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(parts), size),
                           lambda at: add_up(F.slice(parts, at, size), span, one))

    # The outer transform binds the parts once, or every slice would search the text again.
    slices = F.flatten(F.transform(F.array(parts), in_slices))
    whole = add_up(slices, f"array<{span}>", lambda at, part: (
        at + part["at"], F.transform(part["spans"], lambda s: moved(s, at))))
    found = F.filter(F.flatten(whole["spans"]), lambda s: s["size"] >= max(1, rule.shortest))
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda s: F.struct(s["start"], s["end"])))


def scan_texts(rows: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of all rules in every row's whole text (missing: empty).

    ``ledger`` is a folder that all workers share; it may be new. Returns the
    key and ``findings``: kind, start and end of each match by start, then in
    the order of the rules.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256)).alias("blob")
    read = lambda: spark.read.schema(_LEDGER).parquet(
        *(f"{ledger}/{name}" for name in committed_children(spark, ledger)))
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    unseen = named.select(blob).distinct().withColumn("kinds", F.transform(wanted, lambda r: r["kind"]))
    if committed_children(spark, ledger):
        unseen = (unseen.select("blob", F.inline(wanted)).join(read(), ["blob", "kind", "version"], "left_anti")
                  .groupBy("blob").agg(F.collect_set("kind").alias("kinds")))
    # The row with the smallest key brings the text of each unseen blob.
    chosen = (named.select("key", blob).groupBy("blob").agg(F.min("key").alias("key"))
              .join(unseen, "blob"))
    # The key is missing if no row with that content has one.
    chosen = chosen.select(F.col("key").alias("chosen_key"), F.col("blob").alias("chosen_blob"), "kinds")
    texts = named.withColumn("blob", blob).join(
        chosen.hint("shuffle_hash"),
        F.col("key").eqNullSafe(F.col("chosen_key")) & (F.col("blob") == F.col("chosen_blob")))
    scanned = texts.select("blob", F.inline(F.array(*(
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                 F.when(F.array_contains("kinds", r.kind), F.coalesce(_spans(F.col("text"), r), F.array()))
                 .alias("spans")) for r in rules)))).filter("spans is not null").dropDuplicates(["blob", "kind"])
    scanned.write.parquet(f"{ledger}/{new_version_name()}")

    number = F.array_position(F.lit([r.kind for r in rules]), F.col("kind"))
    findings = (read().filter("size(spans) > 0").join(F.broadcast(spark.createDataFrame(
        [(r.kind, r.version) for r in rules], "kind string, version int")), ["kind", "version"])
        .select("blob", "kind", number.alias("number"), F.inline("spans")).distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "number", "end", "kind"))).alias("found")))
    return (named.select("key", blob).join(findings, "blob", "left")
            .select(F.col("key").alias(key), F.coalesce(F.transform("found", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))), F.array()).alias("findings")))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with counts and a digest of the basic kinds."""
    found = scan_texts(spark.read.parquet(table_path(tables_dir, "documents")),
                       new_job_folder(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")
    number_of = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(number_of(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))
