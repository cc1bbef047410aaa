import pytest

from tallymill.analyses.queries import reciprocal_cost_allocation
from tallymill.definitions import SqlDefinitions
from tallymill.settings import COST_CENTER
from tests.support.checks import connect_duckdb, collect_sorted


def make_expense_line(center, amount):
    return ("6000", amount, [(COST_CENTER, center)] if center else [])


def add_allocation(books, sender, **receivers):
    debits = [make_expense_line(center, amount) for center, amount in receivers.items()]
    credit = make_expense_line(sender, -sum(receivers.values()))
    books.entry(
        f"from {sender}", "2025-01-31", credit, *debits, journal_source_id="allocations"
    )


def test_reciprocal_allocation_matches_iterative_method(spark, small):
    costs = {"it": 1000.0, "hr": 500.0, "shop": 70.0, "plant": 0.0, None: 9.0}
    shares = {"it": {"hr": 20, "shop": 50, "plant": 30}, "hr": {"it": 40, "plant": 60}}
    small.entry(
        "direct",
        "2025-01-15",
        *(make_expense_line(center, cost) for center, cost in costs.items()),
    )
    for sender, receivers in shares.items():
        add_allocation(small, sender, **receivers)

    for sender in [*shares] * 50:
        amount, costs[sender] = costs[sender], 0.0
        for receiver, percent in shares[sender].items():
            costs[receiver] += amount * percent / 100

    result = reciprocal_cost_allocation(spark, small.write())
    assert dict(collect_sorted(result, "cost_center", "final_cost")) == pytest.approx(
        costs, abs=1e-4
    )
    assert collect_sorted(result.where("is_service"), "cost_center") == [
        ("hr",),
        ("it",),
    ]


def test_closed_cycle_allocates_costs_to_net_receiver(spark, small):
    small.entry(
        "direct", "2025-01-15", make_expense_line("a", 10), make_expense_line("b", 1)
    )
    add_allocation(small, "a", b=7)
    add_allocation(small, "b", a=3)
    result = reciprocal_cost_allocation(spark, small.write())
    assert collect_sorted(result, "cost_center", "final_cost") == [("a", 0), ("b", 11)]


def test_all_direct_spend_is_allocated_to_final_centers(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    direct_spend = connect_duckdb(data_dir).sql(
        f"""SELECT source_relation, company_id, ledger_currency_id, sum(ledger_net_amount)::DOUBLE
        FROM ({SqlDefinitions().statement("spend_rows")})
        WHERE journal_source_id IS DISTINCT FROM 'allocations' GROUP BY ALL"""
    )
    unallocated = {row[:3]: row[3] for row in direct_spend.fetchall()}
    centers = reciprocal_cost_allocation(spark, data_dir).collect()
    assert any(center.is_service and center.received_cost for center in centers)
    for center in centers:
        retained_cost = (
            center.direct_cost + center.received_cost - center.passed_on_cost
        )
        assert center.final_cost == pytest.approx(retained_cost, abs=1e-3)
        assert not (center.is_service and center.final_cost)
        unallocated[center[:3]] = unallocated.get(center[:3], 0) - center.final_cost
    assert max(map(abs, unallocated.values())) < 0.01


def test_messy_data_yields_one_non_null_cost_per_center(spark, messy):
    result = reciprocal_cost_allocation(spark, messy).toPandas()
    assert not result.duplicated(list(result.columns[:4])).any()
    assert result.final_cost.notna().all()


def collect_final_costs(spark, books):
    return collect_sorted(
        reciprocal_cost_allocation(spark, books.write()), "cost_center", "final_cost"
    )


def test_cost_passes_through_center_with_zero_net_allocation(spark, small):
    small.entry("direct", "2025-01-15", make_expense_line("it", 100))
    add_allocation(small, "it", hr=100)
    add_allocation(small, "hr", shop=100)
    assert collect_final_costs(spark, small) == [("hr", 0), ("it", 0), ("shop", 100)]


def test_cost_passes_through_centers_upstream_of_closed_cycle(spark, small):
    small.entry("direct", "2025-01-15", make_expense_line("it", 100))
    for sender, receiver, amount in (
        ("it", "hr", 9),
        ("hr", "a", 8),
        ("a", "b", 7),
        ("b", "a", 3),
    ):
        add_allocation(small, sender, **{receiver: amount})
    assert collect_final_costs(spark, small) == [
        ("a", 0),
        ("b", 100),
        ("hr", 0),
        ("it", 0),
    ]


def test_deduplicates_tags_and_splits_line_between_centers(spark, small):
    it = (COST_CENTER, "it")
    plant = (COST_CENTER, "plant")
    small.entry(
        "direct", "2025-01-15", ("6000", 100, [it, it]), ("6000", 10, [it, it, plant])
    )
    add_allocation(small, "it", shop=1)
    assert collect_final_costs(spark, small) == [("it", 0), ("plant", 5), ("shop", 105)]
