"""Reports over current documents and payload diagnostics, against plain-Python
statements of the same rules over Python's gzip and json."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from compare import diff, spark_rows, _norm
from docshred.plans import documents, payloads

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module")
def envs(request):
    cache = {}

    def get(base):
        if base not in cache:
            cache[base] = brute.decoded_envelopes(base)
        return cache[base]
    return get


def _counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def _method(v):
    return v.strip().lower() if isinstance(v, str) else None


def _current(envs, base):
    return brute.current_documents(envs(base))


def _check(spark, df, rows):
    got, want = spark_rows(df), _counter(rows)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_by_item_name(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for e in _current(envs, base):
        items = e["doc"].get("order_items")
        for it in items if isinstance(items, list) else []:
            groups[brute.as_str(brute.get(it, "item_name"))].append(brute.as_money(brute.get(it, "item_price")))
    _check(spark, documents.revenue_by_item_name(spark, base),
           [(k, len(v), _sum(v)) for k, v in groups.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_revenue_and_mix(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    monthly, mix = defaultdict(list), defaultdict(list)
    for e in _current(envs, base):
        d = e["doc"]
        t = brute.as_time(d.get("order_date"))
        monthly[(t.strftime("%Y-%m") if t else None, _method(brute.get(d, "payment", "method")))].append(
            brute.as_money(d.get("order_price")))
        mix[(_method(brute.get(d, "payment", "method")), brute.as_int(brute.get(d, "payment", "installments")))].append(
            brute.as_money(brute.get(d, "payment", "amount")))
    _check(spark, documents.monthly_revenue_by_method(spark, base),
           [(*k, len(v), _sum(v)) for k, v in monthly.items()])
    _check(spark, documents.installment_mix(spark, base), [(*k, len(v), _sum(v)) for k, v in mix.items()])


def _tranches(d):
    t = brute.get(d, "payment", "tranches")
    return t if isinstance(t, list) else []


@pytest.mark.parametrize("folder", FOLDERS)
def test_receivables_and_exposure(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    months, exposure = defaultdict(list), defaultdict(list)
    as_of = dt.date(2026, 1, 1)
    for e in _current(envs, base):
        d = e["doc"]
        cid = brute.as_int(brute.get(d, "client", "id"))
        for t in _tranches(d):
            if t is None:
                continue
            due = brute.as_date(brute.get(t, "date_of_payment"))
            value = brute.as_money(brute.get(t, "value"))
            months[due.strftime("%Y-%m") if due else None].append(value)
            if cid is not None and due is not None and due > as_of:
                exposure[cid].append((value, due))
    _check(spark, documents.receivables_by_due_month(spark, base),
           [(k, len(v), _sum(v)) for k, v in months.items()])
    _check(spark, documents.credit_exposure_by_client(spark, base),
           [(k, len(v), _sum(x for x, _ in v), max(d for _, d in v)) for k, v in exposure.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_summary_and_dimension(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    per_client, latest = defaultdict(list), {}
    for e in _current(envs, base):
        d = e["doc"]
        cid = brute.as_int(brute.get(d, "client", "id"))
        if cid is None:
            continue
        t = brute.as_time(d.get("order_date"))
        per_client[cid].append((brute.as_money(d.get("order_price")), t))
        key = (t is not None, t or dt.datetime.min, e["order_id"])
        if cid not in latest or key > latest[cid][0]:
            latest[cid] = (key, e)
    rows = []
    for cid, v in per_client.items():
        times = [t for _, t in v if t is not None]
        rows.append((cid, len(v), _sum(p for p, _ in v), min(times) if times else None,
                     max(times) if times else None))
    _check(spark, documents.client_order_summary(spark, base), rows)
    dim = []
    for cid, (_, e) in latest.items():
        c = brute.get(e["doc"], "client")
        dim.append((cid, *[brute.as_str(brute.get(c, k)) for k in ("first_name", "last_name", "cpf", "rg", "email")],
                    brute.as_date(brute.get(c, "birth_date")), brute.as_time(e["doc"].get("order_date")), e["order_id"]))
    _check(spark, documents.client_dimension_latest(spark, base), dim)


def _age(born, on):
    return on.year - born.year - ((on.month, on.day) < (born.month, born.day))


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_bands_days_and_histogram(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    bands, days, hist = defaultdict(list), defaultdict(list), Counter()
    for e in _current(envs, base):
        d = e["doc"]
        t = brute.as_time(d.get("order_date"))
        b = brute.as_date(brute.get(d, "client", "birth_date"))
        price = brute.as_money(d.get("order_price"))
        if t is None or b is None:
            band = "unknown"
        else:
            a = _age(b, t.date())
            band = next((lab for lim, lab in documents.AGE_BANDS if a < lim), "65_plus")
        bands[band].append(price)
        if t is not None:
            days[t.date()].append(price)
        items = d.get("order_items")
        hist[len(items) if isinstance(items, list) else 0] += 1
    _check(spark, documents.client_age_bands(spark, base), [(k, len(v), _sum(v)) for k, v in bands.items()])
    _check(spark, documents.daily_order_counts(spark, base), [(k, len(v), _sum(v)) for k, v in days.items()])
    _check(spark, documents.items_per_order_histogram(spark, base), list(hist.items()) and
           [(k, n) for k, n in hist.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_domains_and_keys(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    domains, keys = defaultdict(list), Counter()
    declared = {"order_id", "order_date", "order_price", "client", "order_items", "payment"}
    for e in _current(envs, base):
        d = e["doc"]
        email = brute.as_str(brute.get(d, "client", "email"))
        dom = None
        if email is not None and "@" in email:
            dom = email.rsplit("@", 1)[1].strip().lower() or None
        domains[dom].append(brute.as_int(brute.get(d, "client", "id")))
        for k in set(d) - declared:
            keys[k] += 1
    _check(spark, documents.email_domain_counts(spark, base),
           [(k, len(v), len({c for c in v if c is not None})) for k, v in domains.items()])
    _check(spark, documents.unknown_document_keys(spark, base), list(keys.items()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_items_and_totals(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    without, checks = [], []
    for e in _current(envs, base):
        d = e["doc"]
        items = d.get("order_items")
        price = brute.as_money(d.get("order_price"))
        if not isinstance(items, list):
            without.append((e["order_id"], "missing", price))
        elif not items:
            without.append((e["order_id"], "empty", price))
        elif all(i is None for i in items):
            without.append((e["order_id"], "only_nulls", price))
        items_total = _sum(brute.as_money(brute.get(i, "item_price")) for i in (items if isinstance(items, list) else []))
        tranches = brute.get(d, "payment", "tranches")
        amount = brute.as_money(brute.get(d, "payment", "amount"))
        tranches_total = _sum(brute.as_money(brute.get(t, "value")) for t in (tranches if isinstance(tranches, list) else []))
        items_ok = items_total is not None and price is not None and items_total == price
        tranches_ok = (not isinstance(tranches, list) or not tranches
                       or (tranches_total is not None and amount is not None and tranches_total == amount))
        if not items_ok or not tranches_ok:
            checks.append((e["order_id"], price, amount, items_total, tranches_total, items_ok, tranches_ok))
    _check(spark, documents.orders_without_items(spark, base), without)
    _check(spark, documents.order_total_check(spark, base), checks)


def _cents_half_up(num, den):
    q = (2 * abs(num) + den) // (2 * den)
    return q if num >= 0 else -q


@pytest.mark.parametrize("folder", FOLDERS)
def test_tranche_schedule_audit(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    rows = []
    for e in _current(envs, base):
        d = e["doc"]
        p = d.get("payment") if isinstance(d.get("payment"), dict) else {}
        n = brute.as_int(p.get("installments"))
        t = brute.as_time(d.get("order_date"))
        amount = brute.as_money(p.get("amount"))
        if brute.as_str(p.get("method")) != "credit_card" or n is None or n < 1 or t is None or amount is None:
            continue
        cents = int(amount * 100)
        b = _cents_half_up(cents, n)
        actual = defaultdict(list)
        for tr in _tranches(d):
            k = brute.as_int(brute.get(tr, "installment_number"))
            if tr is not None and k is not None:
                actual[k].append(tr)
        for i in range(1, n + 1):
            ev = Decimal(cents - b * (n - 1) if i == n else b) / 100
            ed = t.date() + dt.timedelta(days=30 * i)
            a = actual[i][0] if actual.get(i) else None
            av = brute.as_money(brute.get(a, "value")) if a else None
            ad = brute.as_date(brute.get(a, "date_of_payment")) if a else None
            if av != ev or ad != ed:
                rows.append((e["order_id"], i, ev, av, ed, ad))
        for k, trs in actual.items():
            if k < 1 or k > n:
                for tr in trs:
                    rows.append((e["order_id"], k, None, brute.as_money(brute.get(tr, "value")), None,
                                 brute.as_date(brute.get(tr, "date_of_payment"))))
    _check(spark, documents.tranche_schedule_audit(spark, base), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unparsed_dates(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    bad = Counter()
    for e in _current(envs, base):
        d = e["doc"]
        v = d.get("order_date")
        if isinstance(v, str) and brute.as_time(v) is None:
            bad[("order_date", v)] += 1
        v = brute.get(d, "client", "birth_date")
        if isinstance(v, str) and brute.as_date(v) is None:
            bad[("birth_date", v)] += 1
        for t in _tranches(d):
            v = brute.get(t, "date_of_payment")
            if isinstance(v, str) and brute.as_date(v) is None:
                bad[("date_of_payment", v)] += 1
    _check(spark, documents.unparsed_date_report(spark, base), [(*k, n) for k, n in bad.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_lists_and_largest(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    cur = _current(envs, base)
    sized = sorted(((len(e["inflated"]), e["order_id"], e["doc"]) for e in cur), key=lambda x: (-x[0], x[1]))[:20]
    want = [(i + 1, oid, size, len(d.get("order_items")) if isinstance(d.get("order_items"), list) else 0)
            for i, (size, oid, d) in enumerate(sized)]
    got = [tuple(r) for r in documents.largest_documents(spark, base).orderBy("rank").collect()]
    assert got == want
    top = documents.top_clients_by_spend(spark, base).orderBy("rank").collect()
    summary = documents.client_order_summary(spark, base).filter("spent IS NOT NULL").collect()
    expect = sorted(summary, key=lambda r: (-r.spent, r.client_id))[:10]
    assert [r.client_id for r in top] == [r.client_id for r in expect]
    names = documents.top_item_names_by_revenue(spark, base).orderBy("rank").collect()
    rev = documents.revenue_by_item_name(spark, base).filter("item_name IS NOT NULL AND revenue IS NOT NULL").collect()
    expect = sorted(rev, key=lambda r: (-r.revenue, r.item_name.encode()))[:10]
    assert [r.item_name for r in names] == [r.item_name for r in expect]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_diagnostics(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    es = envs(base)
    inflate, decode, parse, quarantine, sizes = [], [], [], [], defaultdict(list)
    for e in es:
        raw, payload = e["inflated"], e["compressed_json"]
        if payload is not None:
            inflate.append((e["order_id"], e["extracted_at"], len(payload), raw is not None,
                            None if raw is None else len(raw),
                            None if raw is None else hashlib.md5(raw).hexdigest()))
        if raw is not None:
            text = e["text"]
            try:
                raw.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            decode.append((e["order_id"], e["extracted_at"], valid, len(text),
                           hashlib.md5(text.encode("utf-8")).hexdigest()))
            d = e["doc"]
            items, tranches = brute.get(d, "order_items"), brute.get(d, "payment", "tranches")
            parse.append((e["order_id"], e["extracted_at"], d is not None, brute.as_int(brute.get(d, "order_id")),
                          brute.as_str(brute.get(d, "order_date")), brute.as_money(brute.get(d, "order_price")),
                          brute.as_int(brute.get(d, "client", "id")), brute.as_str(brute.get(d, "payment", "method")),
                          len(items) if isinstance(items, list) else None,
                          len(tranches) if isinstance(tranches, list) else None,
                          brute.as_int(brute.get(d, "payment", "installments"))))
            sizes[e["order_date"][:7]].append((len(payload), len(raw)))
        if payload is None:
            reason = "null_payload"
        elif raw is None:
            reason = "bad_gzip"
        elif not decode[-1][2]:
            reason = "bad_utf8"
        elif e["doc"] is None:
            reason = "bad_json"
        else:
            reason = None
        if reason:
            quarantine.append((e["order_id"], e["extracted_at"], reason))
    _check(spark, payloads.inflate_payloads(spark, base), inflate)
    _check(spark, payloads.decode_payload_text(spark, base), decode)
    _check(spark, payloads.parse_order_documents(spark, base), parse)
    _check(spark, payloads.quarantine_bad_payloads(spark, base), quarantine)
    _check(spark, payloads.document_size_profile(spark, base),
           [(m, len(v), sum(a for a, _ in v), sum(b for _, b in v), max(b for _, b in v)) for m, v in sizes.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_mismatch_positions_and_sql_counts(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    mism, pos, methods = [], [], defaultdict(list)
    for e in envs(base):
        d = e["doc"]
        if e["inflated"] is None or d is None:
            continue
        env_price = Decimal(repr(e["order_price"])).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        fields = [("order_id", str(e["order_id"]), brute.as_int(d.get("order_id"))),
                  ("order_date", e["order_date"], brute.as_str(d.get("order_date"))),
                  ("order_price", str(env_price), brute.as_money(d.get("order_price"))),
                  ("client_id", str(e["client_id"]), brute.as_int(brute.get(d, "client", "id")))]
        for name, ev, dv in fields:
            dtext = None if dv is None else str(dv)
            if dtext != ev:
                mism.append((e["order_id"], e["extracted_at"], name, ev, dtext))
        items = d.get("order_items")
        for i, it in enumerate(items if isinstance(items, list) else []):
            pos.append((e["order_id"], e["extracted_at"], i, brute.as_int(brute.get(it, "id")),
                        brute.as_str(brute.get(it, "item_name")), brute.as_money(brute.get(it, "item_price")),
                        brute.as_str(brute.get(it, "item_description"))))
        methods[brute.as_str(brute.get(d, "payment", "method"))].append(brute.as_money(d.get("order_price")))
    _check(spark, payloads.envelope_document_mismatch(spark, base), mism)
    _check(spark, payloads.extract_items_with_position(spark, base), pos)
    _check(spark, payloads.payload_sql_method_counts(spark, base),
           [(k, len(v), _sum(v)) for k, v in methods.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_document_conflicts(spark, request, envs, folder):
    base = request.getfixturevalue(folder)
    values, docs = defaultdict(lambda: defaultdict(set)), Counter()
    for e in _current(envs, base):
        c = brute.get(e["doc"], "client")
        cid = brute.as_int(brute.get(c, "id"))
        if cid is None:
            continue
        docs[cid] += 1
        for f in documents.CLIENT_FIELDS:
            v = brute.as_str(brute.get(c, f))
            if v is not None:
                values[cid][f].add(v)
    rows = []
    for cid, n in docs.items():
        counts = [len(values[cid][f]) for f in documents.CLIENT_FIELDS]
        bad = [f for f, k in zip(documents.CLIENT_FIELDS, counts) if k > 1]
        if bad:
            rows.append((cid, n, *counts, bad))
    _check(spark, documents.client_document_conflicts(spark, base), rows)
