"""Dropped lines against a plain Python version, and the perfect hash on its own."""

import re
from collections import defaultdict

import numpy as np
import pytest

from docshred.llm import line_dedup


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("index_bytes", [300, 1 << 27])
def test_lines_match_a_plain_version(spark, odd_docs, index_bytes):
    lines = [f"a line that several documents share, number {i}" for i in range(40)]
    rows = [(100 - i, "\n".join(f"{' ' * (i % 3)}{x.upper() if i % 2 else x}\t" for x in lines[i % 7::3]) + f"\nown line of {i}\n\nshort\nshort") for i in range(50)]
    rows += [(200, "ÀÉ long enough À\nàé long enough à\n" * 2), (201, "ÀÉ LONG ENOUGH À"), (202, "123456789\n1234567890"), (203, "123456789\n1234567890\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text")).repartition(4)
    rows = [tuple(r) for r in docs.collect()]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            holders[key(line)].add(i)
    want = []
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or i is None or i == min(holders[key(x)])]
        want.append((str(i), len(every), len(every) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_repeated_lines(docs, index_bytes=index_bytes).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in found) == sorted(want)
    assert sum(r.n_dropped for r in found) > 100


def test_no_lines_from_no_documents(no_docs):
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    sizes, words = line_dedup.perfect_hash(keys)
    slots = line_dedup.PerfectHashes(sizes[None, :], words).slots(keys, np.zeros(len(keys), dtype=np.int64))
    assert (np.sort(slots) == np.arange(len(keys))).all()
    assert len(words) * 64 < 5 * len(keys)
