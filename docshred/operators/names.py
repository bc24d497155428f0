"""Name normalization and derived e-mail addresses over client tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshred.functions.text import first_word, fold_latin, last_word, trim_white


def fold_accents(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each of ``cols`` by its Latin-folded form (see :func:`fold_latin`)."""
    for c in cols:
        df = df.withColumn(c, fold_latin(F.col(c)))
    return df


def derive_email(first: Column, last: Column, domain: Column, separator: str | Column = ".") -> Column:
    """``first word of first`` + separator + ``last word of last`` + ``@`` + domain, with the
    names folded and lower-cased; null when either name is null or has no word.  The
    separator is a string or a per-row column."""
    f = first_word(F.lower(fold_latin(first)))
    l = last_word(F.lower(fold_latin(last)))
    ok = first.isNotNull() & last.isNotNull() & (F.length(f) > 0) & (F.length(l) > 0)
    sep = separator if isinstance(separator, Column) else F.lit(separator)
    return F.when(ok, F.concat(f, sep, l, F.lit("@"), domain))


def preferred_domain(mail_domain: Column) -> Column:
    """A client's preferred domain, trimmed and lower-cased; null when null or empty."""
    d = F.lower(trim_white(mail_domain))
    return F.when(F.length(d) > 0, d)


def with_derived_email(people: DataFrame, domains: DataFrame, out: str = "derived_email",
                       separator: str = ".", first: str = "first_name", last: str = "last_name",
                       key: str = "client_id", preferred: str = "mail_domain") -> DataFrame:
    """``people`` with column ``out``: the address from the names and the preferred domain
    when set, else the domain list entry ``key mod n + 1`` of the ``n`` domains
    (``domain_id``, ``domain``).

    The domain list is a small fixed dimension; Spark broadcasts it by its measured size.
    """
    spark = people.sparkSession
    fallback = domains.select(F.col("domain_id").alias("_domain_id"),
                              F.col("domain").alias("_fallback"))
    # The number of domains is a scalar subquery, planned with the join, not a driver action.
    df = spark.sql(f"SELECT *, CAST(pmod(`{key}`, (SELECT count(*) FROM {{domains}})) + 1 AS INT) "
                   "AS _domain_id FROM {people}", people=people, domains=domains)
    df = df.join(fallback, "_domain_id", "left")
    domain = F.coalesce(preferred_domain(F.col(preferred)), F.col("_fallback"))
    return (df.withColumn(out, derive_email(F.col(first), F.col(last), domain, separator))
              .drop("_domain_id", "_fallback"))


def derive_emails(people: DataFrame, domains: DataFrame, separator: str = ".",
                  key: str = "client_id", **names) -> DataFrame:
    """``(key, email)`` per client (see :func:`with_derived_email`)."""
    return with_derived_email(people, domains, "email_", separator, key=key, **names) \
        .select(key, F.col("email_").alias("email"))
