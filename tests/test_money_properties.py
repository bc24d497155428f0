"""Properties of the cent-exact operators over many random groups in one Spark job:
shares and tranches add up to their total, and every non-last part is the exact
half-up rounding of its proportional value."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from docshred.operators.money import allocate_total, schedule_installments

CENT = Decimal("0.01")

groups = st.lists(
    st.tuples(st.integers(min_value=0, max_value=99_999_99),
              st.lists(st.integers(min_value=0, max_value=50_000), min_size=1, max_size=12)),
    min_size=1, max_size=40)


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(groups)
def test_allocation_adds_up(spark, data):
    rows = [(g, i, Decimal(t) / 100, Decimal(w) / 100)
            for g, (t, ws) in enumerate(data) for i, w in enumerate(ws)]
    df = spark.createDataFrame(rows, "g int, i int, t decimal(15,2), w decimal(15,2)")
    out = allocate_total(df, "g", "t", "w", ["i"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r)
    for g, (t, ws) in enumerate(data):
        shares = sorted(by_group[g], key=lambda r: r.i)
        total, wsum = Decimal(t) / 100, sum(ws)
        if wsum == 0:
            assert all(r.share is None for r in shares)
            continue
        assert sum(r.share for r in shares) == total
        for r in shares[:-1]:
            assert r.share == _half_up(total * Decimal(ws[r.i]) / Decimal(wsum))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=99_999_99), st.integers(min_value=1, max_value=48)),
                min_size=1, max_size=40))
def test_schedules_add_up(spark, data):
    rows = [(k, "credit_card", Decimal(c) / 100, n, None) for k, (c, n) in enumerate(data)]
    df = spark.createDataFrame(rows, "payment_id int, method string, amount decimal(15,2), "
                                     "installments int, start_date date")
    out = schedule_installments(df).collect()
    by_payment = {}
    for r in out:
        by_payment.setdefault(r.payment_id, []).append(r)
    for k, (c, n) in enumerate(data):
        parts = sorted(by_payment[k], key=lambda r: r.installment_number)
        amount = Decimal(c) / 100
        assert [r.installment_number for r in parts] == list(range(1, n + 1))
        assert sum(r.tranche_value for r in parts) == amount
        assert all(r.tranche_value == _half_up(amount / n) for r in parts[:-1])
