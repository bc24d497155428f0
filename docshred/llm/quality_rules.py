"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

:func:`text_statistics` computes length, symbol, stop-word and line statistics of a text as
one struct expression, and :func:`verdict` turns a table of :class:`Rule` rows into one
boolean expression over it.  No user function runs and nothing is shuffled, so the filter
costs one pass over the texts at any size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshred.llm.common import NOT_SPACE, let, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and in to is a that for it on as with was by be are this at from or "
    "der die und den das von zu mit des auf für ist im dem nicht ein eine "
    "de la le et les des en un une du que est pour dans qui sur pas au "
    "el y los del se las por con una su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure`` lies outside ``[low, high]``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: Bounds of ordinary prose.  ``mean_word_chars`` catches joined or shredded text,
#: ``symbol_ratio`` markup and table residue, ``stop_ratio`` word lists and shouting,
#: ``dup_line_ratio`` and ``repeat_ratio`` boilerplate and loops.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_ratio", high=0.05),
    Rule("stop_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.4),
    Rule("repeat_ratio", high=0.35),
    Rule("upper_ratio", high=0.5),
)


def _repeated(ws: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Equal windows become neighbours by sorting, so
    the cost is n log n in the words of one text, also for a text that only repeats."""
    def spread(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        last = F.size(hashes) - 1

        def starts(s: Column) -> Column:
            twin = lambda x, k: (((k > 0) & (F.get(s, k - 1)["h"] == x["h"]))
                                 | ((k < last) & (F.get(s, k + 1)["h"] == x["h"])))
            return F.array_sort(F.transform(F.filter(s, twin), lambda x: x["i"]))

        def covered(p: Column) -> Column:
            gaps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
            return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

        return let(let(ordered, starts), covered)

    windows = F.transform(F.sequence(F.lit(0), F.size(ws) - 3),
                          lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)))
    return F.when(F.size(ws) < 4, 0).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(spread(h))))


def text_statistics(text: Column) -> Column:
    """A struct of counts and ratios of one text; a null text counts as an empty one.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines holding a word), ``n_dup_lines`` (of those, equal to an earlier
    line), ``n_repeat_words``.  Ratios are 0 for a text without words."""
    def build(ws: Column) -> Column:
        lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
        joined = F.array_join(ws, "")
        stops = F.size(F.filter(ws, lambda w: F.lower(w).isin(STOP_WORDS)))
        counts = F.struct(
            F.size(ws).cast("long").alias("n_words"),
            let(joined, lambda j: F.struct(
                F.length(j).cast("long").alias("chars"),
                F.regexp_count(j, F.lit("[" + SYMBOLS + "]")).cast("long").alias("symbols"),
                F.regexp_count(j, F.lit(r"\p{Lu}")).cast("long").alias("upper"))).alias("c"),
            stops.alias("stops"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                          F.size(F.array_distinct(x)).cast("long").alias("d"))).alias("l"),
            _repeated(ws).cast("long").alias("rep"))
        return let(counts, finish)

    def finish(c: Column) -> Column:
        ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
        return F.struct(
            c["n_words"].alias("n_words"), c["c"]["chars"].alias("word_chars"),
            c["c"]["symbols"].alias("n_symbols"), c["l"]["n"].alias("n_lines"),
            (c["l"]["n"] - c["l"]["d"]).alias("n_dup_lines"), c["rep"].alias("n_repeat_words"),
            ratio(c["c"]["chars"], c["n_words"]).alias("mean_word_chars"),
            ratio(c["c"]["symbols"], c["c"]["chars"]).alias("symbol_ratio"),
            ratio(c["c"]["upper"], c["c"]["chars"]).alias("upper_ratio"),
            ratio(c["stops"], c["n_words"]).alias("stop_ratio"),
            ratio(c["l"]["n"] - c["l"]["d"], c["l"]["n"]).alias("dup_line_ratio"),
            ratio(c["rep"], c["n_words"]).alias("repeat_ratio"),
            ratio(c["n_words"], c["l"]["n"]).alias("words_per_line"))

    return let(words(text), build)


def verdict(stats: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds."""
    return reduce(lambda a, b: a & b, (stats[r.measure].between(r.low, r.high) for r in rules), F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with the columns of :func:`text_statistics`, ``base_failed`` (too short, or
    mostly repeated) and ``kept`` in place of ``text``.

    Input columns whose names clash with these are replaced.  Null and empty texts fail the
    base check; equal texts get equal results; an empty table gives an empty one."""
    kept = [c for c in docs.columns if c != text]
    out = docs.select(*kept, F.explode(F.array(text_statistics(F.col(text)))).alias("_stats"))
    s = F.col("_stats")
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])
    names = [f.name for f in out.schema["_stats"].dataType.fields]
    return out.withColumns({**{n: s[n] for n in names}, "base_failed": failed,
                            "kept": ~failed & verdict(s, rules)}).drop("_stats")
