"""Secret scans against Python's regular expressions. All secrets are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder
from vaultsight.llm.secrets import RULES, Rule, scan_texts
from vaultsight.plans.storage import committed_children

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def _expected(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, group, least)) in enumerate(PATTERNS.items())
             for m in p.finditer(text or "") if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_findings_equal_direct_search(spark):
    rng = random.Random(4)
    pieces = ["password: ", "Token='", "api_key = ", "APIKEY=", "secret", "é😀", "abcdef0123456789" * 2, "AKIA", "AKIAABCDEFGHIJKL",
              "short", "longer-value", ":", "=", " ", "\n", "deadbeef", "\"", "x"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", *texts[:20], "token=abcdefgh " * 3000]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").repartition(3)
    for row in scan_texts(docs, new_job_folder(spark, "test"), rules=RULES[:3]).collect():
        assert [tuple(s) for s in row.findings] == _expected(rows[row.doc_id][1])


def test_time_grows_with_the_matches(spark):
    word = "deadbeef" * 4
    docs = spark.createDataFrame([(1, f"{word} " * 80_000)], "doc_id long, text string")
    start = time.monotonic()
    spans = scan_texts(docs, new_job_folder(spark, "test")).first().findings
    assert [tuple(s) for s in spans] == [("hex", 33 * k, 33 * k + 32) for k in range(80_000)]
    assert time.monotonic() - start < 60  # adding up one match after the other takes minutes


def test_only_new_blobs_and_rules_are_scanned(spark):
    ledger = new_job_folder(spark, "test")
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa bb"), (3, "bb")], "doc_id long, text string")
    rules = (Rule("a", "a+"), Rule("b", "b+"))
    scanned = lambda: spark.read.parquet(f"{ledger}/{committed_children(spark, ledger)[-1]}").count()
    assert [r.findings for r in scan_texts(docs, ledger, rules=rules).sort("doc_id").collect()] == [
        [("a", 0, 2), ("b", 3, 5)], [("a", 0, 2), ("b", 3, 5)], [("b", 0, 2)]]
    assert scanned() == 4
    more = docs.union(spark.createDataFrame([(4, "a")], docs.schema))
    assert scan_texts(more, ledger, rules=rules).filter("doc_id = 4").first().findings == [("a", 0, 1)]
    assert scanned() == 2
    newer = (rules[0], Rule("b", "b", version=2))
    assert scan_texts(more, ledger, rules=newer).filter("doc_id = 3").first().findings == [("b", 0, 1), ("b", 1, 2)]
    assert scanned() == 3
    assert scan_texts(docs.limit(0), ledger).select(F.count("*")).first()[0] == 0


def test_rows_without_a_key_are_scanned(spark):
    docs = spark.createDataFrame([(None, "token=abcdefgh"), (None, "none"), (1, "none")], "doc_id long, text string")
    found = scan_texts(docs, new_job_folder(spark, "test")).filter("size(findings) > 0").collect()
    assert [(r.doc_id, r.findings) for r in found] == [(None, [("assign", 0, 14)])]
