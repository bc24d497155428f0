"""Reports and derivations over the flat order tables (shop_orders, order_lines,
payment_plans) and over the plain columns of envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshred.functions.text import nfc, strict_timestamp, trim_white, words
from docshred.operators.money import (allocate_total, rejected_installments,
                                      schedule_installments, to_cents)
from docshred.operators.ordered import previous_in_order, running_totals
from docshred.plans.common import distinct_flat, envelopes, flat
from docshred.session import fresh_path

SUM = "decimal(25,2)"
MONEY = "decimal(15,2)"


def _money(col: Column) -> Column:
    """A double amount taken to cents, half up."""
    return (to_cents(col) / 100).cast(MONEY)


def _orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shop orders (repeated rows are copies)."""
    return distinct_flat(spark, base, "shop_orders")


def _parsed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shop orders whose order_date parses strictly, with ``ts``."""
    return (_orders(spark, base).withColumn("ts", strict_timestamp(F.col("order_date")))
            .filter(F.col("ts").isNotNull()))


def priced_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order lines, all columns, with ``item_price``: the line's share of its
    order's total weighted by list price times quantity (see :func:`allocate_total`)."""
    lines = distinct_flat(spark, base, "order_lines")
    totals = _orders(spark, base).select("order_id", F.col("order_price").alias("_total"))
    weight = F.col("list_price").cast("decimal(38,2)") * F.col("quantity")
    df = (lines.join(totals, "order_id", "left").withColumn("_weight", weight))
    # Line number, then item id; the other line columns only break ties between distinct
    # lines that share both, so that exactly one line of an order is the last.
    order = ["line_number", "item_id", "item_name", "item_description", "list_price", "quantity"]
    out = allocate_total(df, "order_id", "_total", "_weight", order, out="item_price")
    return out.drop("_total", "_weight")


def allocate_line_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct order line's share of its order's total, weighted by list price times
    quantity, exact to the cent with the last line taking the remainder."""
    return priced_lines(spark, base).select("order_id", "line_number", "item_id", "item_price")


def _payments_with_start(spark: SparkSession, base: str) -> DataFrame:
    starts = _orders(spark, base).select(
        "order_id", F.to_date(strict_timestamp(F.col("order_date"))).alias("start_date"))
    plans = flat(spark, base, "payment_plans")
    return (plans.join(starts, "order_id", "left")
            .withColumn("amount", _money(F.col("amount"))))


def schedule_payment_tranches(spark: SparkSession, base: str,
                              rejects_path: str | None = None) -> DataFrame:
    """Installment schedule of every payment plan; credit payments with a missing or
    non-positive count are written to a side table (under the checkpoint folder unless
    ``rejects_path`` is given) instead."""
    payments = _payments_with_start(spark, base)
    rejected_installments(payments).write.mode("overwrite").parquet(
        rejects_path or fresh_path(spark, "rejected_payments"))
    out = schedule_installments(payments)
    return out.select("payment_id", "order_id", "method", "installments",
                      F.col("installment_number").try_cast("smallint").alias("installment_number"), "tranche_value", "due_date")


def flat_receivables_by_due_month(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled tranche count and value per due month."""
    payments = _payments_with_start(spark, base)
    t = schedule_installments(payments).filter(F.col("tranche_value").isNotNull())
    return (t.groupBy(F.date_format("due_date", "yyyy-MM").alias("due_month"))
            .agg(F.count(F.lit(1)).alias("tranches"),
                 F.sum("tranche_value").cast(SUM).alias("receivable")))


def order_payment_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per shop order: its price, its payments, the amount paid and the balance.

    Payments are summed per order before the join, so the join sees one row per order.
    """
    orders = _orders(spark, base).select(
        "order_id", _money(F.col("order_price")).alias("order_price"))
    paid = (flat(spark, base, "payment_plans")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(_money(F.col("amount"))).alias("paid")))
    out = orders.join(paid, "order_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast(SUM)
    return out.select("order_id", "order_price",
                      F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
                      paid_col.alias("paid"),
                      (F.col("order_price") - paid_col).cast(SUM).alias("balance"))


def line_revenue_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units, list revenue and orders per product (distinct lines).

    Map-side partial aggregation keeps the product on a tenth of all lines from becoming a
    hot task; the distinct order count is a two-level aggregation keyed (item, order) first.
    """
    lines = distinct_flat(spark, base, "order_lines")
    value = F.round(F.col("list_price").cast("decimal(30,6)") * F.col("quantity"), 2)
    return (lines.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(value).cast(SUM).alias("list_revenue"),
                 F.count_distinct("order_id").alias("orders")))


LINE_DEFECTS = ("orphan", "null_price", "zero_price", "bad_quantity", "repeated")


def line_defects(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct line rows with ``copies`` and their first defect (see :data:`LINE_DEFECTS`);
    lines without a defect are dropped.  All line columns are kept."""
    cols = lines.columns
    grouped = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    df = grouped.join(known, "order_id", "left")
    defect = (F.when(F.col("_known").isNull(), F.lit("orphan"))
              .when(F.col("list_price").isNull(), F.lit("null_price"))
              .when(F.col("list_price") == 0, F.lit("zero_price"))
              .when(F.col("quantity") < 1, F.lit("bad_quantity"))
              .when(F.col("copies") > 1, F.lit("repeated")))
    return df.withColumn("defect", defect).filter(F.col("defect").isNotNull()).drop("_known")


def order_line_defects(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Defective order lines with their first defect; the full defective rows are also
    written to a quarantine table (under the checkpoint folder unless a path is given)."""
    bad = line_defects(flat(spark, base, "order_lines"), flat(spark, base, "shop_orders"))
    path = quarantine_path or fresh_path(spark, "order_line_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return (spark.read.parquet(path)
            .select("order_id", "line_number", "item_id", "defect", "copies"))


def repeat_purchase_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days between consecutive orders of each client (order time, then order id)."""
    orders = _parsed_orders(spark, base).select("client_id", "order_id", "ts")
    out = previous_in_order(orders, "client_id", F.to_date("ts"), ["ts", "order_id"],
                            ["order_id", "ts"])
    return (out.filter(F.col("previous_order_id").isNotNull())
            .select("client_id", "order_id", "previous_order_id",
                    F.datediff(F.to_date("ts"), F.to_date("previous_ts")).cast("int").alias("gap_days")))


def running_client_spend(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative spend per client, order by order (order_date text, then order id)."""
    orders = _orders(spark, base).withColumn(
        "_price", _money(F.col("order_price")))
    out = running_totals(orders, "client_id", F.substring("order_date", 1, 10),
                         ["order_date", "order_id"], "_price", total="running_spend",
                         number="order_number")
    return out.select("client_id", "order_id", "order_number",
                      F.col("running_spend").cast(SUM).alias("running_spend"))


def cohort_retention_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Clients of each first-order month still ordering k months later.

    Orders are first reduced to distinct (client, month), so a client with many orders
    adds at most one row per month to the join and the counts.
    """
    active = (_parsed_orders(spark, base)
              .select("client_id", F.trunc("ts", "month").alias("month")).distinct())
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "client_id")
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (joined.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_clients")))
    return (counts.join(sizes, "cohort_month")
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "months_since",
                    "active_clients", "cohort_size"))


def daily_revenue_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar day, gaps filled with 0, with a trailing seven-day mean.

    The daily table has one row per day of the order span, so the final window over it
    is small whatever the number of orders.
    """
    orders = _parsed_orders(spark, base)
    daily = (orders.groupBy(F.to_date("ts").alias("day"))
             .agg(F.sum(_money(F.col("order_price"))).alias("revenue")))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("avg_7d"))


def client_spend_rank_by_month(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Top clients by monthly spend, ranked densely within each month.

    ``dense_rank() <= top`` lets Spark cut each month to its top ranks before the shuffle.
    """
    orders = _parsed_orders(spark, base).filter(F.col("order_price").isNotNull())
    spend = (orders.groupBy(F.date_format("ts", "yyyy-MM").alias("month"), "client_id")
             .agg(F.sum(_money(F.col("order_price"))).cast(SUM).alias("spend")))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc())
    return (spend.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .filter(F.col("rank") <= top))


def approx_distinct_items_by_month(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products sold per month."""
    months = _parsed_orders(spark, base).select(
        "order_id", F.date_format("ts", "yyyy-MM").alias("month")).distinct()
    lines = flat(spark, base, "order_lines").select("order_id", "item_id")
    return (lines.join(months, "order_id")
            .groupBy("month").agg(F.approx_count_distinct("item_id", rsd).alias("items")))


def approx_frequent_items(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counts are exact: a partial aggregation per product, then a filter against the total
    computed as a scalar subquery.
    """
    lines = flat(spark, base, "order_lines")
    return spark.sql(
        "SELECT item_id, count(*) AS lines FROM {lines} GROUP BY item_id "
        "HAVING count(*) >= {support} * (SELECT count(*) FROM {lines})",
        lines=lines, support=support)


def item_pair_counts(spark: SparkSession, base: str, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    A pair can reach ``min_orders`` only if each of its products does, so baskets are first
    cut to products present in ``min_orders`` orders; pairs are formed only from those.
    """
    baskets = flat(spark, base, "order_lines").select("order_id", "item_id").distinct()
    frequent = (baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders).select("item_id"))
    kept = baskets.join(frequent, "item_id", "left_semi")
    a = kept.select("order_id", F.col("item_id").alias("item_a"))
    b = kept.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").filter(F.col("item_a") < F.col("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def item_description_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and distinct lines per word of product descriptions (lower case, NFC).

    Each line sorts its words, so the first of equal ones can be told without a shuffle."""
    lines = distinct_flat(spark, base, "order_lines")
    ordered = F.array_sort(words(nfc(F.lower("item_description"), spark)))
    marked = F.transform("ws", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (F.get("ws", i - 1) != w)).alias("first")))
    return (lines.select(F.explode(F.array(ordered)).alias("ws")).select(F.inline(marked))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("lines")))


def normalized_item_name_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines and distinct products per item name, trimmed, NFC and lower-cased."""
    lines = distinct_flat(spark, base, "order_lines")
    name = F.lower(nfc(trim_white(F.col("item_name")), spark))
    return (lines.groupBy(name.alias("name"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("item_id").alias("item_ids")))


# --- envelope plain columns ---------------------------------------------------------------

def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per order month: envelopes, envelopes more than a day late, and the longest delay.
    Only plain envelope columns are read; payloads are never touched."""
    env = envelopes(spark, base).select("order_date", "extracted_at")
    delay = (F.unix_timestamp("extracted_at")
             - F.unix_timestamp(strict_timestamp(F.col("order_date"))))
    df = env.select(F.substring("order_date", 1, 7).alias("month"), delay.alias("delay"))
    return (df.groupBy("month")
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.count(F.when(F.col("delay") > 86400, 1)).alias("late"),
                 F.max("delay").cast("bigint").alias("max_delay_seconds")))


def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each order (distinct extraction times) with validity intervals and
    whether the payload changed from the previous version.

    Payloads are compared through their MD5 and length, so one shuffle by order moves a few bytes
    per version; removing copies and ordering versions both use it.
    """
    digest = F.when(F.col("compressed_json").isNotNull(),
                    F.concat(F.md5("compressed_json"),
                             F.lpad(F.octet_length("compressed_json").cast("string"), 12, "0")))
    env = (envelopes(spark, base)
           .select("order_id", "extracted_at", "order_price", digest.alias("digest"))
           .repartition("order_id").distinct())
    versions = Window.partitionBy("order_id").orderBy("extracted_at")
    number = F.row_number().over(versions)
    changed = (number > 1) & ~F.col("digest").eqNullSafe(F.lag("digest").over(versions))
    return env.select("order_id", number.alias("version"), F.col("extracted_at").alias("valid_from"),
                      F.lead("extracted_at").over(versions).alias("valid_to"), "order_price",
                      changed.alias("payload_changed"))


# --- reference SQL ----------------------------------------------------------------------
# The same results stated as plain SQL over the flat tables (DuckDB dialect), used by the
# tests as an independent statement of each report.  Views carry the table names.

_STRICT_TIME = r"regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')"
_PARSED_TIME = (f"CASE WHEN {_STRICT_TIME} THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END")

ORDER_PAYMENT_BALANCE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_price FROM shop_orders),
p AS (SELECT order_id, count(*) AS payments, sum(CAST(amount AS DECIMAL(15,2))) AS paid
      FROM payment_plans GROUP BY order_id)
SELECT o.order_id, CAST(o.order_price AS DECIMAL(15,2)) AS order_price,
       coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(25,2)) AS paid,
       CAST(CAST(o.order_price AS DECIMAL(15,2)) - coalesce(p.paid, 0) AS DECIMAL(25,2)) AS balance
FROM o LEFT JOIN p ON o.order_id = p.order_id
"""

LINE_REVENUE_BY_ITEM_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT item_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(round(CAST(list_price AS DECIMAL(30,6)) * quantity, 2)) AS DECIMAL(25,2)) AS list_revenue,
       count(DISTINCT order_id) AS orders
FROM l GROUP BY item_id
"""

ORDER_LINE_DEFECTS_SQL = """
WITH g AS (SELECT order_id, line_number, item_id, item_name, item_description, list_price,
                  quantity, count(*) AS copies
           FROM order_lines GROUP BY ALL),
k AS (SELECT DISTINCT order_id AS known_id FROM shop_orders),
d AS (SELECT g.*, CASE WHEN k.known_id IS NULL THEN 'orphan'
                       WHEN list_price IS NULL THEN 'null_price'
                       WHEN list_price = 0 THEN 'zero_price'
                       WHEN quantity < 1 THEN 'bad_quantity'
                       WHEN copies > 1 THEN 'repeated' END AS defect
      FROM g LEFT JOIN k ON g.order_id = k.known_id)
SELECT order_id, line_number, item_id, defect, copies FROM d WHERE defect IS NOT NULL
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT client_id, order_id, {_PARSED_TIME} AS ts FROM shop_orders),
s AS (SELECT client_id, order_id, ts, lag(order_id) OVER w AS previous_order_id, lag(ts) OVER w AS pts
      FROM o WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY client_id ORDER BY ts, order_id))
SELECT client_id, order_id, previous_order_id,
       CAST(date_diff('day', CAST(pts AS DATE), CAST(ts AS DATE)) AS INTEGER) AS gap_days
FROM s WHERE previous_order_id IS NOT NULL
"""

RUNNING_CLIENT_SPEND_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT client_id, order_id, CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(coalesce(sum(CAST(order_price AS DECIMAL(15,2))) OVER
            (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(25,2)) AS running_spend
FROM o WINDOW w AS (PARTITION BY client_id ORDER BY order_date, order_id)
"""

COHORT_RETENTION_MONTHLY_SQL = f"""
WITH a AS (SELECT DISTINCT client_id, date_trunc('month', {_PARSED_TIME}) AS m FROM shop_orders),
b AS (SELECT * FROM a WHERE m IS NOT NULL),
c AS (SELECT client_id, min(m) AS cm FROM b GROUP BY client_id),
sz AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm)
SELECT strftime(c.cm, '%Y-%m') AS cohort,
       CAST(date_diff('month', c.cm, b.m) AS INTEGER) AS months_since,
       count(*) AS active_clients, any_value(sz.cohort_size) AS cohort_size
FROM b JOIN c ON b.client_id = c.client_id JOIN sz ON sz.cm = c.cm
GROUP BY 1, 2
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT CAST({_PARSED_TIME} AS DATE) AS day, CAST(order_price AS DECIMAL(15,2)) AS price FROM o),
d AS (SELECT day, sum(price) AS revenue FROM p WHERE day IS NOT NULL GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(25,2)) AS revenue,
       avg(CAST(coalesce(d.revenue, 0) AS DOUBLE)) OVER
           (ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM cal LEFT JOIN d ON cal.day = d.day
"""

CLIENT_SPEND_RANK_BY_MONTH_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT strftime({_PARSED_TIME}, '%Y-%m') AS month, client_id,
             CAST(order_price AS DECIMAL(15,2)) AS price
      FROM o WHERE order_price IS NOT NULL),
s AS (SELECT month, client_id, CAST(sum(price) AS DECIMAL(25,2)) AS spend
      FROM p WHERE month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY spend DESC) AS rk FROM s)
SELECT month, client_id, spend, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

ITEM_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM order_lines)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

APPROX_FREQUENT_ITEMS_SQL = """
SELECT item_id, count(*) AS lines FROM order_lines GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH e AS (SELECT substr(order_date, 1, 7) AS month,
                  CAST(floor(epoch(extracted_at)) AS BIGINT)
                  - CAST(epoch({_PARSED_TIME}) AS BIGINT) AS d
           FROM order_envelopes)
SELECT month, count(*) AS envelopes, count(*) FILTER (WHERE d > 86400) AS late,
       max(d) AS max_delay_seconds
FROM e GROUP BY month
"""

ORDER_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT order_id, extracted_at, order_price, compressed_json FROM order_envelopes)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, order_price,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE compressed_json IS DISTINCT FROM lag(compressed_json) OVER w END AS payload_changed
FROM e WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
"""

ALLOCATE_LINE_PRICES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT order_id, order_price FROM shop_orders),
j AS (SELECT l.order_id, l.line_number, l.item_id, l.item_name, l.item_description,
             l.list_price, l.quantity,
             CAST(CAST(o.order_price AS DECIMAL(15,2)) * 100 AS HUGEINT) AS t,
             CAST(CAST(l.list_price AS DECIMAL(15,2)) * 100 AS HUGEINT) * l.quantity AS w
      FROM l LEFT JOIN o ON l.order_id = o.order_id),
g AS (SELECT *, sum(w) OVER k AS ws, bool_or(w IS NULL OR w < 0) OVER k AS bad,
             bool_or(t IS NULL) OVER k AS tnull,
             row_number() OVER (PARTITION BY order_id ORDER BY line_number DESC, item_id DESC,
                 item_name DESC, item_description DESC, list_price DESC, quantity DESC) AS from_end
      FROM j WINDOW k AS (PARTITION BY order_id)),
s AS (SELECT *, CASE WHEN NOT bad AND NOT tnull AND ws <> 0
                     THEN sign(t * w) * ((2 * abs(t * w) + ws) // (2 * ws)) END AS share FROM g)
SELECT order_id, line_number, item_id,
       CAST(CAST(CASE WHEN share IS NULL THEN NULL
                      WHEN from_end = 1 THEN t - coalesce(sum(CASE WHEN from_end <> 1 THEN share END)
                                                          OVER (PARTITION BY order_id), 0)
                      ELSE share END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) AS item_price
FROM s
"""

_SCHEDULE_CTE = f"""
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
p AS (SELECT pp.payment_id, pp.order_id, lower(pp.method) AS method, pp.installments AS n,
             CAST(CAST(pp.amount AS DECIMAL(15,2)) * 100 AS HUGEINT) AS c,
             CAST(CASE WHEN regexp_full_match(o.order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                       THEN try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS start
      FROM payment_plans pp LEFT JOIN o ON pp.order_id = o.order_id),
b AS (SELECT *, sign(c) * ((2 * abs(c) + n) // (2 * n)) AS base
      FROM p WHERE method = 'credit_card' AND n >= 1),
t AS (SELECT payment_id, order_id, method, n AS installments, i,
             CASE WHEN i = n THEN c - base * (n - 1) ELSE base END AS cents, start + CAST(30 * i AS INTEGER) AS due_date
      FROM b, LATERAL (SELECT unnest(generate_series(1, n)) AS i)),
schedule AS (
  SELECT payment_id, order_id, method, installments, CAST(i AS SMALLINT) AS installment_number,
         CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) AS tranche_value,
         CAST(due_date AS DATE) AS due_date FROM t
  UNION ALL
  SELECT payment_id, order_id, method, 1, NULL, NULL, NULL
  FROM p WHERE method IS NULL OR method <> 'credit_card')
"""

SCHEDULE_PAYMENT_TRANCHES_SQL = _SCHEDULE_CTE + "SELECT * FROM schedule"

FLAT_RECEIVABLES_BY_DUE_MONTH_SQL = _SCHEDULE_CTE + """
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS tranches,
       CAST(sum(tranche_value) AS DECIMAL(25,2)) AS receivable
FROM schedule WHERE tranche_value IS NOT NULL GROUP BY 1
"""

NORMALIZED_ITEM_NAME_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT lower(nfc_normalize(regexp_replace(item_name, '^\s+|\s+$', '', 'g'))) AS name,
       count(*) AS lines, count(DISTINCT item_id) AS item_ids
FROM l GROUP BY 1
"""

ITEM_DESCRIPTION_WORD_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
w AS (SELECT l.*, unnest(regexp_split_to_array(nfc_normalize(lower(item_description)), '\s+')) AS word FROM l)
SELECT word, count(*) AS occurrences,
       count(DISTINCT (order_id, line_number, item_id, item_name, item_description, list_price, quantity)) AS lines
FROM w WHERE word <> '' GROUP BY word
"""

DEDUPE_ENVELOPES_SQL = "SELECT DISTINCT * FROM order_envelopes"
