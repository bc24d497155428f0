"""Column expressions for text: strict date parsing, Latin accent folding, words and
Unicode normalization.  All but :func:`nfc` are Spark built-ins; NFC runs in a JVM UDF
or, without a JDK, an Arrow-batched Python UDF."""

import re
import unicodedata
from functools import lru_cache

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need only
# pyspark and pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_WIDTH = {"y": r"\d", "M": r"\d", "d": r"\d", "H": r"\d", "m": r"\d", "s": r"\d"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@lru_cache(maxsize=None)
def format_regex(fmt: str) -> str:
    """Anchored regex that accepts exactly the digit counts of a datetime pattern."""
    out = []
    for run in re.finditer(r"(.)\1*", fmt):
        text = run.group(0)
        ch = text[0]
        if ch in _FIELD_WIDTH:
            out.append(_FIELD_WIDTH[ch] + "{%d}" % len(text))
        else:
            out.append(re.escape(text))
    return "^" + "".join(out) + "$"


def strict_timestamp(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a timestamp in the session zone; null unless it has exactly the
    pattern's digit counts and names a real time."""
    c = _c(col)
    return F.when(c.rlike(format_regex(fmt)), F.try_to_timestamp(c, F.lit(fmt)))


def strict_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date; null unless it matches the pattern exactly and is a real date."""
    c = _c(col)
    return F.when(c.rlike(format_regex(fmt)), F.to_date(F.try_to_timestamp(c, F.lit(fmt))))


# --- Latin accent folding ---------------------------------------------------------------

# Letters that canonical decomposition does not split, folded by name as the fold promises:
# German sharp s, ligatures, stroked and dotless letters.
SPECIAL_LATIN_FOLDS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ı": "i",
}


def _is_latin_letter(ch: str) -> bool:
    return unicodedata.name(ch, "").startswith("LATIN ")


@lru_cache(maxsize=1)
def latin_base_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: every precomposed character whose
    canonical decomposition is a Latin letter followed only by combining marks maps to
    that letter.  Built from the Unicode database by that rule, not listed by hand."""
    src, dst = [], []
    for cp in range(0x00C0, 0x2C00):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) < 2 or not _is_latin_letter(dec[0]):
            continue
        if all(unicodedata.combining(m) or unicodedata.category(m).startswith("M")
               for m in dec[1:]):
            src.append(ch)
            dst.append(dec[0])
    return "".join(src), "".join(dst)


def fold_latin(col: Column | str) -> Column:
    """Fold Latin letters with diacritics to their base letters, leaving other scripts,
    case, white space and other characters alone.  Null stays null.

    Composed letters are mapped by :func:`latin_base_table`; combining marks that follow a
    Latin letter (decomposed input) are dropped; the letters of
    :data:`SPECIAL_LATIN_FOLDS` are spelled out.  The result is idempotent and the same
    for composed and decomposed input.
    """
    c = _c(col)
    src, dst = latin_base_table()
    c = F.translate(c, src, dst)
    # Marks after a Latin letter, including ones left behind by letters mapped above.
    c = F.regexp_replace(c, r"(\p{IsLatin})\p{M}+", "$1")
    single = {k: v for k, v in SPECIAL_LATIN_FOLDS.items() if len(v) == 1}
    c = F.translate(c, "".join(single), "".join(single.values()))
    for k, v in SPECIAL_LATIN_FOLDS.items():
        if len(v) > 1:
            c = F.replace(c, F.lit(k), F.lit(v))
    # Marks that followed a special letter now follow its Latin replacement.
    return F.regexp_replace(c, r"(\p{IsLatin})\p{M}+", "$1")


# --- words ------------------------------------------------------------------------------

def first_word(col: Column | str) -> Column:
    """First maximal run of non-white-space characters; empty when there is none."""
    return F.regexp_extract(_c(col), r"(?U)^\s*(\S+)", 1)


def last_word(col: Column | str) -> Column:
    """Last maximal run of non-white-space characters; empty when there is none."""
    return F.regexp_extract(_c(col), r"(?U)(\S+)\s*$", 1)


def words(col: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters."""
    c = _c(col)
    return F.filter(F.split(F.regexp_replace(c, r"(?U)^\s+", ""), r"(?U)\s+"),
                    lambda w: F.length(w) > 0)


def trim_white(col: Column | str) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


# --- Unicode normalization ---------------------------------------------------------------

def _nfc_batch(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else unicodedata.normalize("NFC", v)
                     for v in values.to_pylist()], type=pa.string())


_nfc_arrow = F.arrow_udf(_nfc_batch, T.StringType())


def nfc(col: Column | str, spark=None) -> Column:
    """Unicode NFC form of a string column (Spark has no built-in for it): the JVM UDF when
    a session is given and can build it, else an Arrow-batched Python UDF."""
    if spark is not None:
        from docshred.functions.jvm import jvm_available, register_jvm_nfc
        if jvm_available(spark):
            return F.call_function(register_jvm_nfc(spark), _c(col))
    return _nfc_arrow(_c(col))
