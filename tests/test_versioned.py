"""A table of newest versions against a plain dictionary, and what small merges cost it."""

import random

import pytest

from docshred.session import fresh_path
from docshred.sources import versioned
from docshred.sources.versioned import VersionedTable


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], "id long, at long, v string").schema
    return VersionedTable(spark, fresh_path(spark, "versioned"), schema, "id", "at")


def test_merges_in_any_order_keep_the_newest_rows(spark, table):
    assert table.rows().count() == 0 and table.segments() == []
    rng, want = random.Random(3), {}
    for size in (40, 3, 0, 25, 1):
        batch = {i: rng.randrange(9) for i in rng.sample(range(60), size)}
        newer = {i: at for i, at in batch.items() if i not in want or at > want[i]}
        rows = spark.createDataFrame([(i, at, f"{i}/{at}") for i, at in batch.items()], table.schema)
        assert table.merge(rows) == len(newer)
        want |= newer
        assert sorted(map(tuple, table.rows().collect())) == sorted((i, at, f"{i}/{at}") for i, at in want.items())
    assert table.merge(rows) == 0


def test_small_merges_leave_large_segments_alone(spark, table):
    table.merge(spark.range(10_000).selectExpr("id", "0L AS at", "'' AS v"))
    large = table.segments()[0]
    for n in range(1, 5):
        table.merge(spark.range(n, n + 2).selectExpr("id", f"{n}L AS at", "'' AS v"))
        assert table.segments()[0] == large and len(table.segments()) <= 3
    assert table.rows().count() == 10_000 and table.rows().filter("at > 0").count() == 5
    assert len(table.unused_segments()) > 0 and not any(large[0] in path for path in table.unused_segments())


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, table, monkeypatch):
    table.merge(spark.range(3).selectExpr("id", "1L AS at", "'old' AS v"))
    new = spark.range(2).selectExpr("id", "2L AS at", "'new' AS v")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(versioned, "write_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        table.merge(new)
    assert table.rows().filter("v = 'new'").count() == 0
    assert table.merge(new) == 2 and table.rows().filter("v = 'new'").count() == 2
