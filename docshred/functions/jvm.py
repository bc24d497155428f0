"""The JVM engine: small Java UDFs (GZIP inflate and deflate, Unicode NFC) shipped as
source, compiled once per application with the JDK's compiler against Spark's own jars,
added to the session with ``ADD JAR`` (which also ships them to the executors) and
registered under SQL names.  The work then stays inside the executor JVMs, with no Python
worker in the path."""

import os
import shutil
import subprocess
import tempfile
import zipfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

FUNCTION_NAME = "docshred_gunzip"
CLASS_NAME = "docshred.GunzipUdf"
DEFLATE_NAME = "docshred_gzip"
DEFLATE_CLASS = "docshred.GzipUdf"
NFC_NAME = "docshred_nfc"
NFC_CLASS = "docshred.NfcUdf"
_SOURCES = [os.path.join(os.path.dirname(os.path.abspath(__file__)), "java", name)
            for name in ("GunzipUdf.java", "GzipUdf.java", "NfcUdf.java")]
_jars: dict[str, str] = {}


def _spark_jars() -> str | None:
    home = os.environ.get("SPARK_HOME")
    candidates = [os.path.join(home, "jars")] if home else []
    import pyspark
    candidates.append(os.path.join(os.path.dirname(pyspark.__file__), "jars"))
    return next((c for c in candidates if os.path.isdir(c)), None)


def build_jar(out_dir: str) -> str:
    """Compile the UDF and pack it as a jar in ``out_dir``; raises when no JDK is present."""
    javac = shutil.which("javac")
    jars = _spark_jars()
    if javac is None or jars is None:
        raise RuntimeError("the JVM engine needs javac and Spark's jars")
    classes = tempfile.mkdtemp(prefix="gunzip-classes-")
    subprocess.run([javac, "--release", "17", "-nowarn", "-cp", os.path.join(jars, "*"), "-d", classes,
                    *_SOURCES], check=True, capture_output=True)
    jar = os.path.join(out_dir, "docshred-gunzip.jar")
    with zipfile.ZipFile(jar, "w") as z:
        for root, _, files in os.walk(classes):
            for f in files:
                full = os.path.join(root, f)
                z.write(full, os.path.relpath(full, classes))
    return jar


def register_jvm_gunzip(spark: SparkSession) -> str:
    """Make ``docshred_gunzip(binary)`` callable in this session (and sessions cloned from
    it, such as a streaming query's); returns its name.  The jar is built once per
    application."""
    if spark.catalog.functionExists(FUNCTION_NAME):
        return FUNCTION_NAME
    key = spark.sparkContext.applicationId
    if key not in _jars:
        _jars[key] = build_jar(tempfile.mkdtemp(prefix="gunzip-jar-"))
        spark.sql(f"ADD JAR '{_jars[key]}'")
    spark.udf.registerJavaFunction(FUNCTION_NAME, CLASS_NAME, T.BinaryType())
    spark.udf.registerJavaFunction(DEFLATE_NAME, DEFLATE_CLASS, T.BinaryType())
    spark.udf.registerJavaFunction(NFC_NAME, NFC_CLASS, T.StringType())
    return FUNCTION_NAME


def register_jvm_nfc(spark: SparkSession) -> str:
    """Make ``docshred_nfc(string)`` callable in this session; returns its name."""
    register_jvm_gunzip(spark)
    return NFC_NAME


def register_jvm_gzip(spark: SparkSession) -> str:
    """Make ``docshred_gzip(binary)`` callable in this session; returns its name."""
    register_jvm_gunzip(spark)
    return DEFLATE_NAME


def jvm_available(spark: SparkSession) -> bool:
    try:
        register_jvm_gunzip(spark)
        return True
    except Exception:
        return False
