"""Compare approximate aggregations with exact results."""

import bisect

import pytest

from tallymill.analyses import queries
from tallymill.definitions import SqlDefinitions
from tests.support.checks import connect_duckdb, collect_sorted

POSTED = SqlDefinitions().statement("posted")


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy, sample_data):
    return messy if request.param == "messy" else str(sample_data / "sf0.1")


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT source_relation, ledger_account_code, ledger_currency_id,
            list_sort(list(abs(ledger_net_amount)))
        FROM ({POSTED}) WHERE ledger_net_amount <> 0 GROUP BY ALL"""
    )
    amounts_by_key = {
        tuple(key): list(map(float, amounts)) for *key, amounts in exact.fetchall()
    }
    estimates = collect_sorted(queries.approx_amount_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in estimates} == {
        k: len(v) for k, v in amounts_by_key.items()
    }
    for *key, count, p50, p90, p99 in estimates:
        amounts, tolerance = amounts_by_key[tuple(key)], 0.005 * count + 1
        assert p50 <= p90 <= p99
        for probability, amount in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_distinct_entry_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT source_relation, ledger_account_code, year(accounting_date) AS year,
            count(*), count(DISTINCT journal_entry_id)
        FROM ({POSTED}) WHERE ledger_account_code IS NOT NULL AND accounting_date IS NOT NULL
        GROUP BY source_relation, CUBE (ledger_account_code, year)"""
    )
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact.fetchall()
    }
    estimates = collect_sorted(queries.approx_distinct_entries(spark, folder))
    assert {row[:4]: row[4] for row in estimates} == expected
