"""GZIP codecs for binary columns.

Spark has no GZIP function.  Inflating runs in a Java UDF inside the executor JVMs
(``engine='jvm'``, see :mod:`docshred.functions.jvm`), or in Python on the executors, one
Arrow batch at a time (``engine='arrow'``) or one row at a time (``engine='python'``).
``engine='auto'`` takes the JVM engine when the session can build it, else Arrow.  The
per-value work is zlib's C code in every engine; all agree on every payload.
"""

import gzip as _gzip
import zlib

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need only
# pyspark and pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENGINES = ("auto", "jvm", "arrow", "python")


def inflate_gzip(data):
    """Inflate a payload of one or more complete GZIP members, joining their contents.

    Returns None for a null payload and for a damaged one: zero length, a bad header, a
    truncated member, a wrong CRC or length, or trailing bytes that are not another member.
    """
    if data is None or len(data) == 0:
        return None
    parts = []
    rest = bytes(data)
    while rest:
        member = zlib.decompressobj(wbits=31)  # 31 = GZIP wrapper, CRC and size checked
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            return None
        if not member.eof:
            return None
        rest = member.unused_data
    return b"".join(parts)


def gzip_bytes(data):
    """GZIP one value with a zero header time, so equal input gives equal bytes."""
    if data is None:
        return None
    return _gzip.compress(bytes(data), mtime=0)


def _inflate_batch(values: pa.Array) -> pa.Array:
    return pa.array([inflate_gzip(v) for v in values.to_pylist()], type=pa.binary())


def _gzip_batch(values: pa.Array) -> pa.Array:
    return pa.array([gzip_bytes(v) for v in values.to_pylist()], type=pa.binary())


_inflate_arrow = F.arrow_udf(_inflate_batch, T.BinaryType())
_gzip_arrow = F.arrow_udf(_gzip_batch, T.BinaryType())
_inflate_python = F.udf(inflate_gzip, T.BinaryType())
_gzip_python = F.udf(gzip_bytes, T.BinaryType())


def resolve_engine(spark, engine: str) -> str:
    """The concrete engine for ``engine``: ``'auto'`` becomes ``'jvm'`` when available."""
    if engine not in ENGINES:
        raise ValueError(f"unknown engine {engine!r}; expected one of {ENGINES}")
    if engine == "auto":
        from docshred.functions.jvm import jvm_available
        return "jvm" if spark is not None and jvm_available(spark) else "arrow"
    return engine


def inflate(col: Column | str, engine: str = "auto", spark=None) -> Column:
    """Column expression: the inflated bytes of a GZIP column, null when null or damaged.
    The JVM engine (and ``'auto'``) needs the session, to register its function."""
    engine = resolve_engine(spark, engine)
    if engine == "jvm":
        from docshred.functions.jvm import register_jvm_gunzip
        return F.call_function(register_jvm_gunzip(spark), col if isinstance(col, Column) else F.col(col))
    if engine == "arrow":
        return _inflate_arrow(col)
    return _inflate_python(col)


def deflate(col: Column | str, engine: str = "auto", spark=None) -> Column:
    """Column expression: GZIP of a binary column (one member, zero header time), null for
    null.  The JVM engine (and ``'auto'``) needs the session, to register its function."""
    engine = resolve_engine(spark, engine)
    if engine == "jvm":
        from docshred.functions.jvm import register_jvm_gzip
        return F.call_function(register_jvm_gzip(spark), col if isinstance(col, Column) else F.col(col))
    if engine == "python":
        return _gzip_python(col)
    return _gzip_arrow(col)


def register_sql_functions(spark, inflate_name: str = "gunzip", deflate_name: str = "gzip",
                           engine: str = "auto") -> None:
    """Register the codecs under SQL names, so statements can inflate payloads inline."""
    engine = resolve_engine(spark, engine)
    if engine == "jvm":
        from docshred.functions.jvm import CLASS_NAME, DEFLATE_CLASS, register_jvm_gunzip
        register_jvm_gunzip(spark)
        spark.udf.registerJavaFunction(inflate_name, CLASS_NAME, T.BinaryType())
        spark.udf.registerJavaFunction(deflate_name, DEFLATE_CLASS, T.BinaryType())
        return
    python_rows = engine == "python"
    spark.udf.register(inflate_name, _inflate_python if python_rows else _inflate_arrow)
    spark.udf.register(deflate_name, _gzip_python if python_rows else _gzip_arrow)
