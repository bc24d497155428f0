"""Flat-table reports against their reference SQL, run by DuckDB over the same files."""

import pytest

from compare import diff, duckdb_rows, spark_rows
from docshred.plans import clients, flat

CASES = [
    (flat.order_payment_balance, flat.ORDER_PAYMENT_BALANCE_SQL),
    (flat.line_revenue_by_item, flat.LINE_REVENUE_BY_ITEM_SQL),
    (flat.order_line_defects, flat.ORDER_LINE_DEFECTS_SQL),
    (flat.repeat_purchase_gaps, flat.REPEAT_PURCHASE_GAPS_SQL),
    (flat.running_client_spend, flat.RUNNING_CLIENT_SPEND_SQL),
    (flat.cohort_retention_monthly, flat.COHORT_RETENTION_MONTHLY_SQL),
    (flat.daily_revenue_moving_average, flat.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (flat.client_spend_rank_by_month, flat.CLIENT_SPEND_RANK_BY_MONTH_SQL),
    (flat.item_pair_counts, flat.ITEM_PAIR_COUNTS_SQL),
    (flat.approx_frequent_items, flat.APPROX_FREQUENT_ITEMS_SQL),
    (flat.late_arrival_profile, flat.LATE_ARRIVAL_PROFILE_SQL),
    (flat.order_version_history, flat.ORDER_VERSION_HISTORY_SQL),
    (flat.allocate_line_prices, flat.ALLOCATE_LINE_PRICES_SQL),
    (flat.schedule_payment_tranches, flat.SCHEDULE_PAYMENT_TRANCHES_SQL),
    (flat.flat_receivables_by_due_month, flat.FLAT_RECEIVABLES_BY_DUE_MONTH_SQL),
    (flat.normalized_item_name_counts, flat.NORMALIZED_ITEM_NAME_COUNTS_SQL),
    (flat.item_description_word_counts, flat.ITEM_DESCRIPTION_WORD_COUNTS_SQL),
    (clients.duplicate_cpf_clients, clients.DUPLICATE_CPF_CLIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    got = spark_rows(query(spark, base))
    want = duckdb_rows(base, sql)
    assert got == want, diff(got, want)
