"""Feed-quality report of the ledger: counts of faulty or suspicious rows.

Rows are first collapsed to distinct rows with their copy count, which both
counts repeats and shrinks the data; flags are then summed per customer and
finally over customers. No distinct-aggregate expansion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsight.functions import KNOWN_TYPES, normalized_type
from vaultsight.functions.expressions import normalized_type_sql
from vaultsight.operators.history import _issue_rows

LEDGER_ISSUES = ["null_date", "null_amount", "null_type", "negative_amount", "unknown_type",
                 "non_canonical_type", "repeated_row"]


def ledger_quality_report(txns: DataFrame) -> DataFrame:
    """Seven rows, one per issue, with the rows and customers affected."""
    copies = (txns.groupBy("customer_id", "txn_date", "txn_type", "txn_amount")
              .agg(F.count(F.lit(1)).alias("copies")))
    t = normalized_type()
    flags = {
        "null_date": F.col("txn_date").isNull(),
        "null_amount": F.col("txn_amount").isNull(),
        "null_type": F.col("txn_type").isNull(),
        "negative_amount": F.col("txn_amount") < 0,
        "unknown_type": F.col("txn_type").isNotNull() & ~t.isin(*KNOWN_TYPES),
        "non_canonical_type": ~F.col("txn_type").isin(*KNOWN_TYPES) & t.isin(*KNOWN_TYPES),
    }
    c = F.col("copies")
    per_customer = copies.groupBy("customer_id").agg(
        *[F.sum(F.when(cond, c).otherwise(0)).alias(f"{name}_n")
          for name, cond in flags.items()],
        F.sum(c - 1).alias("repeated_row_n"))
    totals = per_customer.agg(
        *[F.coalesce(F.sum(f"{i}_n"), F.lit(0)).alias(f"{i}_rows") for i in LEDGER_ISSUES],
        *[F.count_if(F.col(f"{i}_n") > 0).alias(f"{i}_customers") for i in LEDGER_ISSUES])
    return _issue_rows(totals, LEDGER_ISSUES)


_T = normalized_type_sql()

LEDGER_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT *, {_T} AS nt FROM customer_transactions),
rep AS (SELECT customer_id, count(*) - 1 AS extra FROM customer_transactions
        GROUP BY customer_id, txn_date, txn_type, txn_amount HAVING count(*) > 1),
x AS (
  SELECT 'null_date' AS issue, count(*) AS rows, count(DISTINCT customer_id) AS customers
    FROM t WHERE txn_date IS NULL
  UNION ALL SELECT 'null_amount', count(*), count(DISTINCT customer_id) FROM t
    WHERE txn_amount IS NULL
  UNION ALL SELECT 'null_type', count(*), count(DISTINCT customer_id) FROM t
    WHERE txn_type IS NULL
  UNION ALL SELECT 'negative_amount', count(*), count(DISTINCT customer_id) FROM t
    WHERE txn_amount < 0
  UNION ALL SELECT 'unknown_type', count(*), count(DISTINCT customer_id) FROM t
    WHERE txn_type IS NOT NULL AND nt NOT IN ('deposit', 'purchase', 'withdrawal')
  UNION ALL SELECT 'non_canonical_type', count(*), count(DISTINCT customer_id) FROM t
    WHERE txn_type NOT IN ('deposit', 'purchase', 'withdrawal')
      AND nt IN ('deposit', 'purchase', 'withdrawal')
  UNION ALL SELECT 'repeated_row', coalesce(sum(extra), 0), count(DISTINCT customer_id)
    FROM rep)
SELECT issue, CAST(rows AS BIGINT) AS rows, CAST(customers AS BIGINT) AS customers FROM x
"""
