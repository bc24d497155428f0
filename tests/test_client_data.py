"""Merged clients, pseudonymized envelopes and the index of identity numbers against plain Python versions."""

import datetime as dt
import gzip
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import brute
import pytest

from docshred.orders import ENVELOPE_SCHEMA
from docshred.plans import clients
from docshred.sources.identity_index import IdentityIndex

FIELDS = ["first_name", "last_name", "cpf", "rg", "email", "birth_date", "mail_domain"]
WHITE = re.compile(r"\s*")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_clients_keep_all_records_and_orders(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    group = {r.client_id: r.cluster_id for r in clients.client_identity_clusters(spark, base).collect()}
    people, orders = defaultdict(list), defaultdict(dict)
    for r in sorted(brute.rows(base, "people"), key=lambda r: r["client_id"]):
        people[group[r["client_id"]]].append(r)
    for r in brute.rows(base, "shop_orders"):
        orders[group.get(r["client_id"], r["client_id"])][r["order_id"]] = r["order_price"]
    cents = lambda x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) if x is not None else 0
    want = {(i, *[next((r[f] for r in rows if r[f] and not WHITE.fullmatch(r[f])), None) for f in FIELDS], len(rows), len(orders[i]),
             Decimal(sum(cents(x) for x in orders[i].values()))) for i, rows in people.items()}
    got = clients.merge_duplicate_clients(spark, base, str(tmp_path / "map"), str(tmp_path / "orders"))
    rows = [tuple(r) for r in got.select("client_id", *FIELDS, "records", "orders", "spend").collect()]
    assert set(rows) == want and len(rows) == len(want) and sum(r[-3] for r in rows) == len(group)
    assert {(r.client_id, r.merged_id) for r in spark.read.parquet(str(tmp_path / "map")).collect()} == set(group.items())
    merged = {r.order_id: r.client_id for r in spark.read.parquet(str(tmp_path / "orders")).collect()}
    assert merged == {o: i for i, found in orders.items() for o in found}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_only_personal_data_changes(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    docs = defaultdict(list)
    for env in brute.decoded_envelopes(base):
        docs[env["order_id"], env["extracted_at"].replace(tzinfo=None)].append(env)
    copies = [clients.pseudonymize_envelopes(spark, base, b"made-up secret", rejected_path=str(tmp_path / f"rejected{i}")).collect() for i in (0, 1)]
    assert Counter(copies[0]) == Counter(copies[1])
    rejected = spark.read.parquet(str(tmp_path / "rejected0"))
    assert rejected.columns == ["order_id", "order_date", "order_price", "client_id", "extracted_at"]
    assert len(copies[0]) + rejected.count() == sum(map(len, docs.values())) and rejected.count() == sum(e["doc"] is None for v in docs.values() for e in v)
    tokens = defaultdict(set)
    for r in copies[0]:
        old = docs[r.order_id, r.extracted_at][0]
        assert (r.order_date, r.order_price, r.client_id) == (old["order_date"], old["order_price"], old["client_id"])
        new, before = json.loads(gzip.decompress(r.compressed_json), parse_float=str), json.loads(old["text"], parse_float=str)
        client, old_client = new.pop("client", None), before.pop("client", None)
        assert new == before
        if not isinstance(old_client, dict):
            assert client is None
            continue
        assert client["id"] == old_client["id"] and set(client) <= {"id", "birth_date", *clients.TOKEN_FIELDS}
        born = brute.as_date(old_client.get("birth_date"))
        assert client.get("birth_date") == (born and f"{born.year}-01-01")
        for f in clients.TOKEN_FIELDS:
            tokens[f, old_client.get(f)].add(client.get(f))
    assert all(len(v) == 1 and (None in v) == (old is None) for (_, old), v in tokens.items())
    assert len({t for v in tokens.values() for t in v if t}) == sum(old is not None for _, old in tokens)


def test_odd_client_objects(spark, tmp_path):
    texts = ['{"n":1.50,"big":123456789012345678901234567890.10,"client":{"id":7,"cpf":12,"rg":"12","extra":1,"email":null},"z":[2, 1]}',
             ' { "client" : "nobody" , "a" : 1 } ', '{"client":{"cpf":"1"},"client":{"cpf":12}}', "{}", "[1]"]
    rows = [(i, "", 0.0, 0, bytearray(gzip.compress(t.encode())), dt.datetime(2020, 1, 1)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/order_envelopes.parquet")
    got = {r.order_id: gzip.decompress(r.compressed_json).decode() for r in clients.pseudonymize_envelopes(spark, str(tmp_path), b"made-up secret").collect()}
    assert got.keys() == {0, 1, 2, 3} and got[1] == ' { "client" : null , "a" : 1 } ' and got[3] == "{}"
    assert got[0].startswith('{"n":1.50,"big":123456789012345678901234567890.10,"client":{"id":7,"cpf":"') and got[0].endswith('"email":null},"z":[2, 1]}')
    client = json.loads(got[0])["client"]
    assert client["cpf"] != client["rg"] and json.loads(got[2])["client"]["cpf"] == client["cpf"] and '"1"' not in got[2]


def test_a_search_reads_few_files_and_finds_every_document(spark, odd, tmp_path):
    folder = tmp_path / "a folder" / "order_envelopes.parquet"
    env = spark.read.parquet(f"{odd}/order_envelopes.parquet")
    env.filter("client_id % 5 != 0").repartition(40, "client_id").write.parquet(str(folder))
    digits = lambda x: re.sub("[^0-9]", "", x or "")

    def expected(numbers):
        docs = [e for e in brute.decoded_envelopes(str(folder.parent)) if e["doc"] is not None]
        newest = {e["order_id"]: e["extracted_at"] for e in brute.current_documents(docs)}
        found = set()
        for e in docs:
            cpf = digits(brute.as_str(brute.get(e["doc"], "client", "cpf")))
            if cpf and cpf in numbers:
                found.add((cpf, e["order_id"], e["extracted_at"].replace(tzinfo=None), brute.as_time(e["doc"].get("order_date")),
                           brute.as_money(e["doc"].get("order_price")), e["extracted_at"] == newest[e["order_id"]]))
        return found

    index = IdentityIndex(spark, str(folder), str(tmp_path / "index"))
    assert index.update() == len(list(folder.glob("*.parquet"))) > 20 and index.update() == 0
    every = {digits(brute.as_str(brute.get(e["doc"], "client", "cpf"))) for e in brute.decoded_envelopes(str(folder.parent))}
    number = min(n for n in every if len(n) == 11)
    wanted = spark.createDataFrame([(f" {number[:3]}.{number[3:]}-",), (number,), ("none",), (None,)], "cpf string")
    got = [tuple(r) for r in index.search(wanted).collect()]
    assert set(got) == expected({number}) and len(got) == len(set(got)) > 0
    few = index.files_with(wanted.filter(f"cpf = '{number}'").withColumnRenamed("cpf", "digits"))
    assert 1 <= len(few) <= 5

    env.filter("client_id % 5 = 0").write.mode("append").parquet(str(folder))
    got = [tuple(r) for r in clients.find_client_documents(spark, str(folder.parent), index_path=str(tmp_path / "index")).collect()]
    docs = [e for e in brute.decoded_envelopes(str(folder.parent))]
    last = max(e["extracted_at"] for e in docs)
    recent = {digits(brute.as_str(brute.get(e["doc"], "client", "cpf"))) for e in docs
              if e["doc"] is not None and e["extracted_at"] >= last - dt.timedelta(days=90)} - {""}
    assert set(got) == expected(recent) and len(got) == len(set(got)) > 0
