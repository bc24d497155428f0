"""Summary views and checks over current order documents: for each envelope order_id, its
newest version whose payload parses to a JSON object.

Each report parses only the document fields it reads, so the current-version shuffle
carries a few columns, not whole documents.  Groupings by client use partial (map-side)
aggregation, which absorbs the one client holding a large share of documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.functions.text import strict_date, strict_timestamp, trim_white
from docshred.operators.money import (CENTS, div_half_up, from_cents, rejected_installments, schedule_installments,
                                      to_cents, tranche_array)
from docshred.orders import DOCUMENT_KEYS, TRANCHE_TYPE
from docshred.plans.common import current
from docshred.session import fresh_path, stage

SUM = "decimal(25,2)"


def _method(col: Column) -> Column:
    """Payment method as grouped in reports: trimmed and lower-cased."""
    return F.lower(trim_white(col))


def _order_time(doc: Column) -> Column:
    return strict_timestamp(doc.order_date)


def _sum_money(col: Column) -> Column:
    return F.sum(col).cast(SUM)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n.  ``orderBy().limit()`` runs as a
    per-partition top-n and one small merge; the window then numbers at most n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_item_name(spark: SparkSession, base: str) -> DataFrame:
    """Lines and revenue per item name as written, over current documents."""
    docs = current(spark, base, ["order_items.item_name", "order_items.item_price"])
    items = docs.select(F.explode("doc.order_items").alias("item"))
    return (items.groupBy(F.col("item.item_name").alias("item_name"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _sum_money(F.col("item.item_price")).alias("revenue")))


def top_item_names_by_revenue(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` item names with the highest revenue (ties: name in byte order)."""
    names = revenue_by_item_name(spark, base).filter(
        F.col("item_name").isNotNull() & F.col("revenue").isNotNull())
    top = _ranked(names, [F.col("revenue").desc(), F.col("item_name").asc()], n)
    return top.select("rank", "item_name", "line_count", "revenue")


def monthly_revenue_by_method(spark: SparkSession, base: str) -> DataFrame:
    """Orders and order value per calendar month and payment method."""
    docs = current(spark, base, ["order_date", "order_price", "payment.method"])
    d = F.col("doc")
    return (docs.groupBy(F.date_format(_order_time(d), "yyyy-MM").alias("month"),
                         _method(d.payment.method).alias("method"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money(d.order_price).alias("revenue")))


def receivables_by_due_month(spark: SparkSession, base: str) -> DataFrame:
    """Tranche count and value per due month, whatever the payment method."""
    docs = current(spark, base, ["payment.tranches.value", "payment.tranches.date_of_payment"])
    t = docs.select(F.explode("doc.payment.tranches").alias("t")).filter(F.col("t").isNotNull())
    return (t.groupBy(F.date_format(strict_date(F.col("t.date_of_payment")), "yyyy-MM")
                      .alias("due_month"))
            .agg(F.count(F.lit(1)).alias("tranches"), _sum_money(F.col("t.value")).alias("receivable")))


def client_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, spend, first and last order time per client id."""
    docs = current(spark, base, ["client.id", "order_price", "order_date"])
    d = F.col("doc")
    ts = _order_time(d)
    return (docs.filter(d.client.id.isNotNull())
            .groupBy(d.client.id.alias("client_id"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money(d.order_price).alias("spent"),
                 F.min(ts).alias("first_order"), F.max(ts).alias("last_order")))


def top_clients_by_spend(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` clients with the highest spend (ties: smaller client id)."""
    summary = client_order_summary(spark, base).filter(F.col("spent").isNotNull())
    top = _ranked(summary, [F.col("spent").desc(), F.col("client_id").asc()], n)
    return top.select("rank", "client_id", "orders", "spent")


def installment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Documents and payment amount per (method, installment count)."""
    docs = current(spark, base, ["payment.method", "payment.installments", "payment.amount"])
    p = F.col("doc.payment")
    return (docs.groupBy(_method(p.method).alias("method"), p.installments.alias("installments"))
            .agg(F.count(F.lit(1)).alias("documents"), _sum_money(p.amount).alias("amount")))


def daily_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders and order value per calendar day of order time."""
    docs = current(spark, base, ["order_date", "order_price"])
    d = F.col("doc")
    day = F.to_date(_order_time(d))
    return (docs.select(day.alias("day"), d.order_price.alias("price"))
            .filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                _sum_money(F.col("price")).alias("revenue")))


def _item_count(doc: Column) -> Column:
    items = doc.order_items
    return F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0)).cast("int")


def items_per_order_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many current documents have each number of items."""
    docs = current(spark, base, ["order_items"], derive={"items": _item_count(F.col("doc"))})
    return docs.groupBy("items").agg(F.count(F.lit(1)).alias("documents"))


AGE_BANDS = [(18, "under_18"), (25, "18_24"), (35, "25_34"), (45, "35_44"), (55, "45_54"),
             (65, "55_64")]


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a 29 February birthday is reached on 1 March."""
    before = ((F.month(on) < F.month(born))
              | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return F.year(on) - F.year(born) - F.when(before, 1).otherwise(0)


def client_age_bands(spark: SparkSession, base: str) -> DataFrame:
    """Orders and value by the client's age at order time, in fixed bands."""
    docs = current(spark, base, ["client.birth_date", "order_date", "order_price"])
    d = F.col("doc")
    age = completed_years(strict_date(d.client.birth_date), F.to_date(_order_time(d)))
    band = F.when(age.isNull(), F.lit("unknown"))
    for bound, label in AGE_BANDS:
        band = band.when(age < bound, F.lit(label))
    band = band.otherwise(F.lit("65_plus"))
    return (docs.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money(d.order_price).alias("revenue")))


def client_dimension_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each client's fields from their latest document (order time, then envelope id).

    ``max(struct(time, id, ...))`` is an aggregate, so each map task keeps one snapshot per
    client before the shuffle; a client with millions of documents costs no hot task.
    """
    docs = current(spark, base, ["client", "order_date"])
    d = F.col("doc")
    c = d.client
    snap = F.struct(_order_time(d).alias("as_of"), F.col("order_id").alias("source_order_id"),
                    c.first_name.alias("first_name"), c.last_name.alias("last_name"),
                    c.cpf.alias("cpf"), c.rg.alias("rg"), c.email.alias("email"),
                    c.birth_date.alias("birth_text"))
    latest = (docs.filter(c.id.isNotNull())
              .groupBy(c.id.alias("client_id")).agg(F.max(snap).alias("s")))
    s = F.col("s")
    return latest.select("client_id", s.first_name.alias("first_name"),
                         s.last_name.alias("last_name"), s.cpf.alias("cpf"), s.rg.alias("rg"),
                         s.email.alias("email"), strict_date(s.birth_text).alias("birth_date"),
                         s.as_of.alias("as_of"), s.source_order_id.alias("source_order_id"))


def email_domain(email: Column) -> Column:
    """The part after the last ``@``, trimmed and lower-cased; null if there is none."""
    dom = F.lower(trim_white(F.substring_index(email, "@", -1)))
    return F.when(F.instr(email, "@") > 0, F.when(F.length(dom) > 0, dom))


def email_domain_counts(spark: SparkSession, base: str) -> DataFrame:
    """Documents and distinct clients per client e-mail domain."""
    docs = current(spark, base, ["client.email", "client.id"])
    c = F.col("doc.client")
    return (docs.groupBy(email_domain(c.email).alias("domain"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct(c.id).alias("clients")))


def credit_exposure_by_client(spark: SparkSession, base: str,
                              as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Per client: tranches falling due after ``as_of``, their value and the last due date."""
    docs = current(spark, base, ["client.id", "payment.tranches.value",
                                 "payment.tranches.date_of_payment"])
    t = (docs.filter(F.col("doc.client.id").isNotNull())
         .select(F.col("doc.client.id").alias("client_id"),
                 F.explode("doc.payment.tranches").alias("t"))
         .filter(F.col("t").isNotNull())
         .withColumn("due", strict_date(F.col("t.date_of_payment")))
         .filter(F.col("due") > F.lit(str(as_of)).cast("date")))
    return (t.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("open_tranches"),
                 _sum_money(F.col("t.value")).alias("exposure"), F.max("due").alias("last_due")))


def largest_documents(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` largest current documents by inflated size (ties: smaller order id)."""
    docs = current(spark, base, ["order_items"], derive={"item_count": _item_count(F.col("doc"))})
    sized = docs.select("order_id", "inflated_bytes", "item_count")
    top = _ranked(sized, [F.col("inflated_bytes").desc(), F.col("order_id").asc()], n)
    return top.select(F.col("rank"), "order_id", "inflated_bytes", "item_count")


def orders_without_items(spark: SparkSession, base: str) -> DataFrame:
    """Current documents with no non-null item: missing list, empty list or only nulls."""
    items = F.col("doc.order_items")
    state = (F.when(items.isNull(), F.lit("missing"))
             .when(F.size(items) == 0, F.lit("empty"))
             .when(F.forall(items, lambda x: x.isNull()), F.lit("only_nulls")))
    docs = current(spark, base, ["order_items", "order_price"],
                   derive={"items_state": state, "order_price": F.col("doc.order_price")})
    return docs.select("order_id", "items_state", "order_price").filter(F.col("items_state").isNotNull())


def _array_sum(values: Column) -> Column:
    """Sum of the non-null values of an array, null when there are none."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0).cast(SUM), lambda acc, x: (acc + x).cast(SUM))
    return F.when(F.size(present) > 0, total)


def _totals(doc: Column) -> dict[str, Column]:
    """Price, amount, the sums that should equal them, and whether they do."""
    tranches = doc.payment.tranches
    items_total = _array_sum(F.transform(doc.order_items, lambda x: x.item_price))
    tranches_total = _array_sum(F.transform(tranches, lambda x: x.value))
    return {
        "order_price": doc.order_price, "amount": doc.payment.amount,
        "items_total": items_total, "tranches_total": tranches_total,
        "items_ok": F.coalesce(items_total == doc.order_price, F.lit(False)),
        "tranches_ok": F.when(tranches.isNull() | (F.size(tranches) == 0), F.lit(True))
                        .otherwise(F.coalesce(tranches_total == doc.payment.amount, F.lit(False)))}


def order_total_check(spark: SparkSession, base: str) -> DataFrame:
    """Current documents whose item prices do not sum to the order price, or whose tranche
    values do not sum to the payment amount."""
    totals = _totals(F.col("doc"))
    docs = current(spark, base, ["order_price", "order_items.item_price", "payment.amount",
                                 "payment.tranches.value"], derive=totals)
    return docs.filter("NOT items_ok OR NOT tranches_ok").select("order_id", *totals)


def order_total_repairs(spark: SparkSession, base: str, unrepaired_path: str | None = None) -> DataFrame:
    """Corrected item prices and installments for the documents that :func:`order_total_check`
    lists: with them in place of the old ones, the totals agree.

    Item prices are scaled to the order price, the last item taking the remainder; payments are
    scheduled anew by the payment-method rules.  Documents with a side that can't be recomputed
    (no price or amount, items worth nothing, a credit payment without installments) are
    written to a side table, under the checkpoint folder unless ``unrepaired_path`` is given.
    """
    d = F.col("doc")
    totals = _totals(d)
    items = F.transform(d.order_items, lambda x, i: F.struct(
        x.id.alias("id"), (i + 1).alias("number"), to_cents(x.item_price).alias("cents")))
    docs = stage(current(spark, base, ["order_date", "order_price", "order_items.id", "order_items.item_price", "payment"],
                         derive={**totals, "start_date": F.to_date(_order_time(d)), "payment_id": d.payment.id,
                                 "method": d.payment.method, "installments": d.payment.installments,
                                 "items": F.when(~totals["items_ok"], F.filter(items, lambda x: x.cents.isNotNull()))})
                 .filter("NOT items_ok OR NOT tranches_ok"), "failing_totals")

    scalable = F.coalesce(F.col("order_price").isNotNull() & (F.col("items_total") != 0), F.lit(False))
    payable = F.col("amount").isNotNull()
    rejected = rejected_installments(docs.filter(~F.col("tranches_ok") & payable))
    (docs.filter((~F.col("items_ok") & ~scalable) | (~F.col("tranches_ok") & ~payable))
     .unionByName(rejected).select("order_id", *totals).distinct()
     .write.parquet(unrepaired_path or fresh_path(spark, "unrepaired_orders")))

    price, whole = to_cents("order_price"), to_cents("items_total")
    sign = F.when(whole < 0, -1).otherwise(1).cast(CENTS)
    scaled = F.transform("items", lambda x: F.struct(
        x.id.alias("id"), x.number.alias("number"),
        div_half_up((price * x.cents).cast(CENTS) * sign, F.abs(whole)).alias("cents")))
    # The explode computes the shares once; they are used three times below.
    shares = docs.filter(~F.col("items_ok") & scalable).select("order_id", price.alias("price"), F.explode(F.array(scaled)).alias("s"))
    others, last = F.slice("s", 1, F.size("s") - 1), F.element_at("s", -1)
    rest = F.col("price") - F.aggregate(others, F.lit(0).cast(CENTS), lambda total, x: (total + x.cents).cast(CENTS))
    every = F.concat(others, F.array(F.struct(last.id.alias("id"), last.number.alias("number"), rest.cast(CENTS).alias("cents"))))
    new_items = shares.select("order_id", F.inline(every)).select(
        "order_id", F.lit("item").alias("part"), "id", "number", from_cents(F.col("cents")).alias("value"),
        F.lit(None).cast("date").alias("due_date"))
    new_tranches = schedule_installments(docs.filter(~F.col("tranches_ok") & payable)).select(
        "order_id", F.lit("tranche").alias("part"), F.col("payment_id").alias("id"),
        F.col("installment_number").cast("int").alias("number"), F.col("tranche_value").alias("value"), "due_date")
    return new_items.unionByName(new_tranches)


def tranche_schedule_audit(spark: SparkSession, base: str) -> DataFrame:
    """Tranches of credit payments that differ from the schedule recomputed from the
    document (value, due date, or a missing side), matched on installment number.

    Expected and actual tranches are compared inside each document row with array
    functions, so the audit adds no shuffle beyond picking current versions.
    """
    docs = current(spark, base, ["order_date", "payment.method", "payment.installments",
                                 "payment.amount", "payment.tranches"])
    p = F.col("doc.payment")
    n = p.installments
    start = F.to_date(_order_time(F.col("doc")))
    docs = docs.filter((p.method == "credit_card") & n.isNotNull() & (n >= 1)
                       & start.isNotNull() & p.amount.isNotNull())
    expected = tranche_array(p.amount, n, start)
    # A payment without the array misses every expected tranche.
    given = F.coalesce(p.tranches, F.array().cast(T.ArrayType(TRANCHE_TYPE)))
    actual = F.filter(given, lambda t: t.isNotNull() & t.installment_number.isNotNull())
    # The first actual tranche of each installment number, as a map: one lookup per
    # expected tranche instead of a scan of all actual tranches.
    keys = F.transform(actual, lambda t: t.installment_number)
    m = F.size(actual)
    first = F.filter(F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                     lambda j: (j <= m) & (F.array_position(keys, F.element_at(keys, j)) == j))
    firsts = F.transform(first, lambda j: F.element_at(actual, j))
    by_number = F.map_from_arrays(F.transform(firsts, lambda t: t.installment_number), firsts)
    # Built once per row (the Generate keeps it from being inlined into the lambda below).
    docs = docs.select("*", F.explode(F.array(by_number)).alias("_by_number"))

    def pair_expected(e):
        a = F.try_element_at(F.col("_by_number"), e.installment_number)
        return F.struct(e.installment_number.alias("installment_number"),
                        e.value.alias("expected_value"), a.value.alias("actual_value"),
                        e.due_date.alias("expected_date"),
                        strict_date(a.date_of_payment).alias("actual_date"))

    outside = F.transform(
        F.filter(firsts, lambda t: (t.installment_number < 1) | (t.installment_number > n)),
        lambda t: F.struct(t.installment_number.alias("installment_number"),
                           F.lit(None).cast("decimal(15,2)").alias("expected_value"),
                           t.value.alias("actual_value"),
                           F.lit(None).cast("date").alias("expected_date"),
                           strict_date(t.date_of_payment).alias("actual_date")))
    rows = docs.select("order_id", F.inline(F.concat(F.transform(expected, pair_expected), outside)))
    differs = (~F.col("expected_value").eqNullSafe(F.col("actual_value"))
               | ~F.col("expected_date").eqNullSafe(F.col("actual_date")))
    return rows.filter(differs).select(
        "order_id", F.col("installment_number").cast("int").alias("installment_number"),
        "expected_value", "actual_value", "expected_date", "actual_date")


def unparsed_date_report(spark: SparkSession, base: str) -> DataFrame:
    """Date and time texts that fail their declared formats, counted by field and text.

    One pass: each document contributes an array of (field, text, bad) entries, its order
    time, birth date and every tranche's due date, which is exploded and counted."""
    docs = current(spark, base, ["order_date", "client.birth_date",
                                 "payment.tranches.date_of_payment"])
    d = F.col("doc")

    def entry(field: str, text: Column, parsed: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), text.alias("text"), parsed.isNull().alias("bad"))

    dues = F.transform(F.coalesce(d.payment.tranches.date_of_payment, F.array()),
                       lambda t: entry("date_of_payment", t, strict_date(t)))
    entries = F.concat(F.array(entry("order_date", d.order_date, strict_timestamp(d.order_date)),
                               entry("birth_date", d.client.birth_date, strict_date(d.client.birth_date))),
                       dues)
    bad = (docs.select(F.inline(entries))
           .filter(F.col("text").isNotNull() & F.col("bad")))
    return (bad.groupBy("field", F.col("text").alias("bad_text"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def unknown_document_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys outside the declared order schema, with the documents carrying each."""
    docs = current(spark, base, ["order_id"], keys=True)
    keys = docs.select(F.explode("doc_keys").alias("json_key"))
    return (keys.filter(~F.col("json_key").isin(*DOCUMENT_KEYS))
            .groupBy("json_key").agg(F.count(F.lit(1)).alias("documents")))


def approx_distinct_clients(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client ids per month (relative error ``rsd``)."""
    docs = current(spark, base, ["order_date", "client.id"])
    d = F.col("doc")
    month = F.date_format(_order_time(d), "yyyy-MM")
    return (docs.select(month.alias("month"), d.client.id.alias("client_id"))
            .filter(F.col("month").isNotNull() & F.col("client_id").isNotNull())
            .groupBy("month").agg(F.approx_count_distinct("client_id", rsd).alias("clients")))


def approx_order_price_quantiles(spark: SparkSession, base: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order price per method, from mergeable
    quantile sketches (rank error about 1/``accuracy`` of the group)."""
    docs = current(spark, base, ["order_price", "payment.method"])
    d = F.col("doc")
    q = F.percentile_approx(d.order_price.cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = (docs.filter(d.order_price.isNotNull())
           .groupBy(_method(d.payment.method).alias("method"))
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("q")))
    return out.select("method", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def sample_orders_by_method(spark: SparkSession, base: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Bernoulli sample of current documents, each kept with probability ``fraction``.

    The draw is a hash of (seed, order id), not a per-partition random stream, so the same
    seed gives the same sample at any partitioning and after task retries; every method's
    stratum is sampled at the same rate.
    """
    docs = current(spark, base, ["payment.method", "order_price"])
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 53)) / float(1 << 53)
    return (docs.filter(u < fraction)
            .select("order_id", _method(F.col("doc.payment.method")).alias("method"),
                    F.col("doc.order_price").alias("order_price")))


CLIENT_FIELDS = ("first_name", "last_name", "cpf", "rg", "email", "birth_date")


def client_document_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Client ids whose identity fields differ between their current documents: per client,
    the number of documents, the number of distinct non-null values of each field as
    written, and the fields that take more than one value.

    Distinct counts are aggregated per (client, field value) first, so a client with a
    large share of documents is spread over many tasks before its counts are combined.
    """
    docs = current(spark, base, ["client"])
    c = F.col("doc.client")
    df = docs.filter(c.id.isNotNull()).select(c.id.alias("client_id"), *[c.getField(f).alias(f) for f in CLIENT_FIELDS])
    counts = df.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.count_distinct(f).alias(f"{f}_values") for f in CLIENT_FIELDS])
    conflicting = F.filter(F.array(*[F.when(F.col(f"{f}_values") > 1, F.lit(f)) for f in CLIENT_FIELDS]),
                           lambda x: x.isNotNull())
    return (counts.withColumn("conflicting_fields", conflicting)
            .filter(F.size("conflicting_fields") > 0))
