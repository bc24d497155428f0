"""Client queries against plain-Python versions over the people table."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from compare import diff, spark_rows, _norm
from docshred.plans import clients

FOLDERS = ["sf001", "odd"]
SPECIAL = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
           "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ı": "i"}


def fold(s):
    if s is None:
        return None
    out = []
    for ch in unicodedata.normalize("NFD", s):
        if unicodedata.category(ch).startswith("M") and out and \
                unicodedata.name(out[-1][-1], "").startswith("LATIN"):
            continue
        out.append(SPECIAL.get(ch, ch))
    return unicodedata.normalize("NFC", "".join(out))


def nfc_rows(df):
    return Counter(tuple(unicodedata.normalize("NFC", v) if isinstance(v, str) else _norm(v) for v in r)
                   for r in df.collect())


def emails(base, sep="."):
    domains = {r["domain_id"]: r["domain"] for r in brute.rows(base, "mail_domains")}
    out = {}
    for p in brute.rows(base, "people"):
        f, l = p["first_name"], p["last_name"]
        fw = fold(f).lower().split() if f is not None else []
        lw = fold(l).lower().split() if l is not None else []
        pref = (p["mail_domain"] or "").strip().lower()
        dom = pref or domains[p["client_id"] % len(domains) + 1]
        out[p["client_id"]] = f"{fw[0]}{sep}{lw[-1]}@{dom}" if fw and lw else None
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_fold_and_emails(spark, request, folder):
    base = request.getfixturevalue(folder)
    people = brute.rows(base, "people")
    got = nfc_rows(clients.fold_name_accents(spark, base))
    want = Counter((p["client_id"], fold(p["first_name"]), fold(p["last_name"])) for p in people)
    assert got == want, diff(got, want)
    want_mail = emails(base)
    got_mail = nfc_rows(clients.derive_client_emails(spark, base))
    assert got_mail == Counter(want_mail.items()), diff(got_mail, Counter(want_mail.items()))
    shared = defaultdict(list)
    for cid, e in want_mail.items():
        if e is not None:
            shared[unicodedata.normalize("NFC", e)].append(cid)
    want_c = Counter((e, len(v), tuple(sorted(v))) for e, v in shared.items() if len(v) > 1)
    assert nfc_rows(clients.derived_email_collisions(spark, base)) == want_c


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters(spark, request, folder):
    base = request.getfixturevalue(folder)
    people = brute.rows(base, "people")
    parent = {p["client_id"]: p["client_id"] for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for p in people:
        digits = re.sub(r"[^0-9]", "", p["cpf"] or "")
        if digits:
            by_key["c" + digits].append(p["client_id"])
        mail = (p["email"] or "").strip().lower()
        if mail:
            by_key["e" + mail].append(p["client_id"])
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    want = Counter()
    for ids in members.values():
        for cid in ids:
            want[(cid, min(ids), len(ids))] += 1
    got = spark_rows(clients.client_identity_clusters(spark, base))
    assert got == want, diff(got, want)
    assert any(n > 1 for _, _, n in want)
