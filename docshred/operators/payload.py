"""Payload decoding: inflate a GZIP column, decode it as UTF-8 text and parse the text into a
typed nested document, all as column expressions evaluated on the executors.

The parse is wrapped in ``explode_outer(array(...))``.  That Generate node is a barrier
Catalyst cannot push filters through, so a filter or an ``explode`` added downstream does
not copy the inflate UDF or the JSON parse into a second evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.functions import gzip as gz

DECODE_MODES = ("replace", "null", "raise")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def spread_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's
    cores) when its scan yields fewer, so the CPU-heavy inflate and parse use every core.

    A large input already splits into many more tasks than cores and is returned as is,
    without a shuffle.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan's own splits
        return df
    if current >= target:
        return df
    return df.repartition(target)


def decompress_column(df: DataFrame, col: str = "compressed_json", out: str = "inflated",
                      engine: str = "auto", on_error: str = "null") -> DataFrame:
    """Add ``out``, the inflated bytes of GZIP column ``col``.

    Null stays null.  A damaged payload gives null under ``on_error='null'`` and fails the
    task under ``on_error='raise'``.  Concatenated members are joined.  The inflate sits
    behind a Generate, so filters on its result never evaluate it twice.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    inflated = gz.inflate(F.col(col), engine, df.sparkSession)
    if out in df.columns:
        df = df.drop(out)
    df = df.select("*", F.explode_outer(F.array(inflated)).alias(out))
    if on_error == "raise":
        df = df.withColumn(out, F.when(F.col(col).isNotNull() & F.col(out).isNull(),
                                       F.raise_error(F.lit(f"damaged GZIP payload in {col}"))
                                       .cast("binary")).otherwise(F.col(out)))
    return df


def sql_decompress(spark: SparkSession, query: str, engine: str = "auto",
                   **views: DataFrame) -> DataFrame:
    """Run SQL that may call ``gunzip(binary)`` (and ``gzip(binary)``) on the given
    DataFrames, each registered as a temporary view under its keyword name; ``{name}`` in
    the query is replaced by it."""
    gz.register_sql_functions(spark, engine=engine)
    keep_last_of_repeated_keys(spark)
    names = {}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names[name] = name
    return spark.sql(query.format(**names))


def decode_text(df: DataFrame, col: str = "inflated", out: str = "text",
                on_error: str = "replace") -> DataFrame:
    """Add ``out``, the UTF-8 text of binary column ``col``.

    ``on_error='replace'`` substitutes one U+FFFD per maximal ill-formed byte sequence,
    ``'null'`` gives null for ill-formed input and ``'raise'`` fails the task.
    """
    raw = F.col(col).cast("string")
    if on_error == "replace":
        text = F.make_valid_utf8(raw)
    elif on_error == "null":
        text = F.try_validate_utf8(raw)
    elif on_error == "raise":
        text = F.validate_utf8(raw)
    else:
        raise ValueError(f"on_error must be one of {DECODE_MODES}")
    return df.withColumn(out, text)


#: A JSON string that counts as a decimal.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Key of the number that follows a document while it is parsed.
END_KEY = "\0end"


def _typed_as_written(dtype: T.DataType) -> T.DataType:
    """``dtype`` with VARIANT where Spark would convert between JSON types: text and decimals, and
    elements of arrays, where one of another type would lose the whole array."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _typed_as_written(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(T.VariantType())
    return T.VariantType() if isinstance(dtype, (T.StringType, T.DecimalType)) else dtype


def _from_variant(v: Column, dtype: T.DataType) -> Column:
    """A VARIANT as ``dtype``, null where its JSON type or range is another."""
    name = dtype.simpleString()
    if isinstance(dtype, T.StructType):
        return F.struct(*[_from_variant(F.try_variant_get(v, f"$['{f.name}']", "variant"), f.dataType).alias(f.name)
                          for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: _from_variant(x, dtype.elementType))
    kind = F.schema_of_variant(v)
    value = F.try_variant_get(v, "$", name)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", value)
    if isinstance(dtype, T.DecimalType):
        text = F.try_variant_get(v, "$", "string")
        return (F.when(kind == "STRING", F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype)))
                .when(kind != "BOOLEAN", value))
    return F.when(kind == "BIGINT", value) if isinstance(dtype, T.IntegralType) else value


def _convert(parsed: Column, dtype: T.DataType) -> Column:
    """A value parsed by :func:`_typed_as_written` as ``dtype``."""
    if isinstance(dtype, T.StructType):
        fields = [_convert(parsed.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(parsed.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(parsed, lambda x: _from_variant(x, dtype.elementType))
    return _from_variant(parsed, dtype) if isinstance(dtype, (T.StringType, T.DecimalType)) else parsed


def _documents_in(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as the first of two objects in an array, each with the fields of ``schema`` and
    :data:`END_KEY`.

    Spark's parsers stop after the first value, so anything behind a document would go unnoticed.  Here
    the second object holds a hash of the text: it is only found there if the text before it is exactly one
    value, since no text can hold its own hash."""
    element = T.StructType([*schema.fields, T.StructField(END_KEY, T.LongType())])
    enclosed = F.concat(F.lit('{"d":['), text, F.lit(',{"\\u0000end":'), F.xxhash64(text).cast("string"), F.lit("}]}"))
    return F.from_json(enclosed, T.StructType([T.StructField("d", T.ArrayType(element))]), JSON_OPTIONS).getField("d")


def _is_whole(documents: Column, text: Column) -> Column:
    """Whether :func:`_documents_in` found one object and nothing else."""
    end = F.get(documents, F.lit(1)).getField(END_KEY)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (end == F.xxhash64(text)), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True where the text is exactly one JSON object, by strict JSON rules."""
    return _is_whole(_documents_in(text, T.StructType([])), text)


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT values hold objects that repeat a key, as JSON allows; the last one counts, as in
    typed fields.  Without this session setting such objects fail to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_documents(df: DataFrame, schema: T.StructType, col: str = "text",
                    out: str = "doc", flag: str = "is_object") -> DataFrame:
    """Add ``out``, the document parsed from JSON text ``col`` against ``schema``, and
    ``flag``, true when the text is one JSON object.

    Keys match exactly; unknown keys are ignored; a field that is missing, of another JSON
    type or out of range is null while its siblings survive, also inside arrays; of a repeated key the
    last one counts.  Decimal fields
    accept JSON numbers and plain decimal strings, rounded half up.  Text that is not exactly one
    JSON object gives a null document.  Pass a narrower schema to parse only the fields a job
    needs.
    """
    keep_last_of_repeated_keys(df.sparkSession)
    text, raw = F.col(col), "_parsed_raw"
    df = df.select("*", F.explode(F.array(_documents_in(text, _typed_as_written(schema)))).alias(raw))
    document = _convert(F.get(raw, F.lit(0)), schema)
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = df.withColumn(flag, _is_whole(F.col(raw), text))
    return df.select(*[c for c in df.columns if c != raw],
                     F.explode(F.array(F.when(F.col(flag), F.coalesce(document, nothing)))).alias(out))


def decode_envelopes(envelopes: DataFrame, schema: T.StructType, payload: str = "compressed_json",
                     engine: str = "auto", keep_text: bool = False,
                     keys: bool = False) -> DataFrame:
    """Inflate, decode and parse the payload column of an envelope table.

    Adds ``payload_ok`` (the payload inflates), ``inflated_bytes``, ``valid_utf8``,
    ``is_object`` and ``doc``; the payload itself is dropped unless it is needed later.
    Every input row is kept; rows whose payload is null or damaged have ``payload_ok``
    false and a null document.  ``keys`` adds ``doc_keys``, the distinct top-level keys of
    each object, as written.
    """
    df = decompress_column(envelopes, payload, out="_inflated", engine=engine)
    df = (df.withColumn("payload_ok", F.col("_inflated").isNotNull())
            .withColumn("inflated_bytes", F.octet_length("_inflated").cast("bigint"))
            .withColumn("valid_utf8", F.when(F.col("payload_ok"),
                                             F.is_valid_utf8(F.col("_inflated").cast("string")))))
    df = decode_text(df, "_inflated", out="_text")
    df = parse_documents(df, schema, col="_text")
    if keys:
        df = df.withColumn("doc_keys", F.when(F.col("is_object"),
                                              F.array_distinct(F.json_object_keys("_text"))))
    if keep_text:
        df = df.withColumnRenamed("_text", "text")
    else:
        df = df.drop("_text")
    return df.drop("_inflated")


def current_documents(decoded: DataFrame, key: str = "order_id",
                      version: str = "extracted_at") -> DataFrame:
    """The current version of each key: among rows whose payload parses to a JSON object,
    the one with the greatest ``version``.  Tied rows are copies, so any one is kept.

    ``row_number() ... = 1`` lets Spark cut each group to one row before the shuffle
    (WindowGroupLimit), so re-extractions cost little beyond the one exchange by key.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (decoded.filter(F.col("is_object"))
            .withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))
