"""Reports that watch single customers: spending out of the ordinary, and signs of leaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions.dealing import deal_out
from vaultsight.functions.expressions import DEBIT_TYPES, month_label, normalized_type, normalized_type_sql

#: Days before a debit that show what the customer usually spends.
HABIT_DAYS = 90

#: Months whose outcomes teach how activity so far predicts an inactive month.
LEARNED_MONTHS = 6

#: A small group of customers is judged as if so many of the larger group around it were in it.
PRIOR_CUSTOMERS = 20


def _total(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda total, entry: total + entry["n"])


def unusual_debits(txns: DataFrame, times: int = 10, at_least: int = 5) -> DataFrame:
    """Purchases and withdrawals of more than ``times`` the customer's typical debit.

    Typical is the median (the lower of two middle amounts) of the customer's debits
    of the 90 days before, the same day left out; ``at_least`` of them are needed.
    Rows without a date or a positive amount are no debits. Repeated rows all count.

    Medians are found in two steps, so that no task holds all debits of a busy
    customer. Amounts are first counted per day by their leading four binary digits,
    a few hundred levels at most, which gives the level that the median lies in.
    Only days with a debit far above that level have exact amounts looked up.
    """
    size, customer_day = txns.count(), ["customer_id", "txn_date"]
    debits = txns.where(F.col("txn_date").isNotNull() & (F.col("txn_amount") > 0)
                        & normalized_type().isin(*DEBIT_TYPES)
                        ).select(*customer_day, "txn_type", "txn_amount")
    level = F.expr("shiftleft(shiftright(txn_amount, greatest(length(bin(txn_amount)) - 4, 0)),"
                   " greatest(length(bin(txn_amount)) - 4, 0))")
    amounts = (deal_out(debits.select(*customer_day, "txn_amount"), size, *customer_day)
               .groupBy(*customer_day, "txn_amount").agg(F.count("*").alias("n"))
               .withColumn("level", level).withColumn("day", F.unix_date("txn_date")))

    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-HABIT_DAYS, -1)
    middle = F.floor((F.col("earlier_debits") - 1) / 2)
    start = F.struct(middle.alias("left"), F.lit(0).cast("long").alias("level"))
    reach = lambda found, entry: F.when(found["left"] < 0, found).otherwise(
        F.struct((found["left"] - entry["n"]).alias("left"), entry["level"].alias("level")))
    days = (amounts.groupBy(*customer_day, "day", "level")
            .agg(F.sum("n").alias("n"), F.max("txn_amount").alias("largest"))
            .groupBy(*customer_day, "day")
            .agg(F.collect_list(F.struct("level", "n")).alias("levels"), F.sum("n").alias("n"),
                 F.max("largest").alias("largest")))
    suspicious = (
        deal_out(days, size, "customer_id")
        .select(*customer_day, "day", "largest", F.sum("n").over(before).alias("earlier_debits"),
                F.flatten(F.collect_list("levels").over(before)).alias("levels"))
        .where(F.col("earlier_debits") >= at_least)
        .withColumn("level", F.aggregate(F.array_sort("levels"), start, reach)["level"])
        .where(F.col("largest") > F.col("level").cast("decimal(38,0)") * times)
        .withColumn("place", middle - _total(F.filter("levels", lambda entry: entry["level"] < F.col("level")))))

    # Days meet earlier amounts in spans of 90 days; the days before any day lie in two of them at most.
    span = lambda day: F.floor(day / HABIT_DAYS)
    spans = F.array_distinct(F.array(span(F.col("day") - HABIT_DAYS), span(F.col("day") - 1)))
    place = ["customer_id", "level", "span"]
    earlier = amounts.select("customer_id", "level", span(F.col("day")).alias("span"), "txn_amount", "n",
                             F.col("day").alias("earlier"))
    looked_up = (
        suspicious.select(*customer_day, "day", "level", "place", "earlier_debits", F.explode(spans).alias("span"))
        .join(deal_out(earlier, size, *place), place)
        .where((F.col("earlier") < F.col("day")) & (F.col("earlier") >= F.col("day") - HABIT_DAYS))
        .select(*customer_day, "earlier_debits", "place", "txn_amount", "n"))
    typical = (
        deal_out(looked_up, size, *customer_day)
        .groupBy(*customer_day, "earlier_debits", "place", "txn_amount").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(Window.partitionBy(*customer_day).orderBy("txn_amount")))
        .where(F.col("upto") > F.col("place"))
        .groupBy(*customer_day, "earlier_debits").agg(F.min("txn_amount").alias("typical_amount")))
    return (debits.join(typical, customer_day)
            .where(F.col("txn_amount") > F.col("typical_amount").cast("decimal(38,0)") * times)
            .select(*customer_day, "txn_type", "txn_amount", "earlier_debits", "typical_amount"))


def inactivity_risk(txns: DataFrame) -> DataFrame:
    """Each customer's risk of making no transaction in the ledger's latest month and in the one after.

    Customers are grouped by how many rows a month they have had since their first,
    and by the months since their last. The risk is the share of such customers who
    were inactive in the six months before the scored one; small groups lean on all
    customers with as many rows a month, and those on all customers. Only rows dated
    before the scored month count, so the latest month shows how good the estimate is.
    """
    number = F.year("txn_date") * 12 + F.month("txn_date") - 1
    active = (txns.where(F.col("txn_date").isNotNull())
              .groupBy("customer_id", number.alias("month")).agg(F.count("*").alias("n")))
    latest = txns.agg(F.max("txn_date").alias("txn_date")).select(number).scalar()
    past = F.filter("active", lambda entry: entry["month"] < F.col("month"))
    first, last = F.array_min("past")["month"], F.array_max("past")["month"]
    # One row per customer and month: a customer's active months are as few as the calendar's.
    outcomes = (
        active.groupBy("customer_id").agg(F.collect_list(F.struct("month", "n")).alias("active"))
        .select("customer_id", "active", F.explode(F.sequence(latest - LEARNED_MONTHS, latest + 1)).alias("month"))
        .withColumn("past", past).where(F.size("past") > 0)
        .select("customer_id", "month",
                F.floor(4 * F.log2(1 + _total(F.col("past")) / (F.col("month") - first))).alias("pace"),
                F.least(F.col("month") - last, F.lit(4)).alias("pause"),
                (~F.exists("active", lambda entry: entry["month"] == F.col("month"))).alias("inactive")))

    # A scored month's own groups are listed too, with nothing learned from them.
    scored = F.explode(F.sequence("month", F.col("month") + LEARNED_MONTHS))
    learned = F.col("month") < F.col("scored")
    groups = (outcomes.groupBy("month", "pace", "pause")
              .agg(F.count_if("inactive").alias("inactive"), F.count("*").alias("customers"))
              .withColumn("scored", scored).where(F.col("scored").between(latest, latest + 1))
              .groupBy("scored", "pace", "pause")
              .agg(*(F.sum(F.when(learned, F.col(c)).otherwise(0)).alias(c) for c in ("inactive", "customers"))))

    def share(around: Column, *within: str) -> Column:
        same = Window.partitionBy("scored", *within)
        return ((F.sum("inactive").over(same) + around * PRIOR_CUSTOMERS)
                / (F.sum("customers").over(same) + PRIOR_CUSTOMERS))

    risks = (groups.withColumn("risk", share(F.lit(0.5))).withColumn("risk", share(F.col("risk"), "pace"))
             .withColumn("risk", share(F.col("risk"), "pace", "pause"))
             .select(F.col("scored").alias("month"), "pace", "pause", "risk"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return (outcomes.join(risks, ["month", "pace", "pause"])
            .select("customer_id", month_label(first_day).alias("txn_month"), "risk"))


UNUSUAL_DEBITS_SQL = f"""
WITH debits AS (
  SELECT customer_id, txn_date, txn_type, txn_amount FROM customer_transactions
  WHERE txn_date IS NOT NULL AND txn_amount > 0 AND {normalized_type_sql()} IN ('purchase', 'withdrawal')),
compared AS (
  SELECT *, count(*) OVER habit AS earlier_debits, quantile_disc(txn_amount, 0.5) OVER habit AS typical_amount
  FROM debits
  WINDOW habit AS (PARTITION BY customer_id ORDER BY txn_date
                   RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM compared WHERE earlier_debits >= 5 AND txn_amount > 10 * typical_amount::HUGEINT
"""
