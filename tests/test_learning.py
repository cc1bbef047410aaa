"""Evaluate the models on held-out data and small datasets with injected patterns or anomalies."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tallymill.definitions import SqlDefinitions
from tallymill.learning import queries
from tallymill.settings import COST_CENTER
from tests.support.checks import configured, connect_duckdb, collect_sorted

DEFINITIONS = SqlDefinitions()
POSTED_ENTRIES_SQL = "SELECT DISTINCT source_relation, journal_entry_id FROM posted"
POSTED_HEADERS_SQL = """SELECT DISTINCT source_relation, id FROM journal_entry
    WHERE journal_entry_status = 'POSTED' AND _deleted IS NOT TRUE"""


@pytest.fixture
def sample(sample_data):
    return str(sample_data / "sf0.01")


def query_first_row(folder, result_df, sql):
    """Return the first row of a query over ``result``, ``posted`` and ``posted_current``."""
    connection = connect_duckdb(folder)
    connection.register("result", result_df.toArrow())
    for view_name in ("posted", "posted_current"):
        connection.sql(f"CREATE VIEW {view_name} AS {DEFINITIONS.statement(view_name)}")
    return connection.sql(sql).fetchall()[0]


def test_account_suggestions_outperform_majority_class_baseline(spark, sample):
    line_count, suggestion_count, accuracy, baseline, high_confidence_accuracy = (
        query_first_row(
            sample,
            queries.suggest_account_codes(spark, sample),
            """SELECT (SELECT count(*) FROM posted_current WHERE accounting_date >= '2025-01-01'),
            count(suggested_code),
            avg((booked_code = suggested_code)::INTEGER),
            avg((booked_code = (SELECT mode(ledger_account_code) FROM posted_current
                WHERE accounting_date < '2025-01-01'))::INTEGER),
            avg((booked_code = suggested_code)::INTEGER) FILTER (confidence > 0.9)
        FROM result""",
        )
    )
    assert suggestion_count == line_count
    assert accuracy > baseline + 0.2
    assert high_confidence_accuracy > 0.9


def test_suggests_account_from_memo_for_miscoded_line(spark, small):
    small.header("history", "2024-05-01")
    for i in range(5):
        small.line("history", "6100", 20 + i, memo=f"Train ticket {i}")
        small.line("history", "6000", 20 + i, memo=f"printer paper #{i}")
        small.line("history", "2000", -40)
    small.header("new", "2025-02-01")
    small.line("new", "6000", 33, memo="filler " * 3000 + "TRAIN")
    small.line("new", None, -33, memo="")
    small.entry("new connection", "2025-02-01", ("9", 1), source_relation="other")
    suggestions_df = queries.suggest_account_codes(spark, small.write())
    actual = collect_sorted(
        suggestions_df, "booked_code", "suggested_code", "confidence > 0.5"
    )
    assert actual == [
        ("6000", "6100", True),
        ("9", "6100", False),
        (None, "2000", True),
    ]


def test_cost_center_suggestions_outperform_per_company_majority_class_baseline(
    spark, sample
):
    accuracy, baseline = query_first_row(
        sample,
        queries.suggest_cost_centers(spark, sample),
        f"""SELECT avg((booked_cost_center = suggested_cost_center)::INTEGER),
            avg((booked_cost_center = commonest)::INTEGER)
        FROM result
        JOIN posted_current USING (source_relation, journal_entry_id, journal_entry_line_index)
        JOIN (
            SELECT source_relation, company_id, mode(cost_center_reference_id) AS commonest
            FROM ({DEFINITIONS.statement("spend_rows")})
            WHERE accounting_date < '2025-01-01' GROUP BY ALL
        ) USING (source_relation, company_id)""",
    )
    assert accuracy > baseline + 0.1


def test_cost_centers_are_suggested_within_a_connection_only(spark, small):
    shop_tag = (COST_CENTER, "shop")
    road_tag = (COST_CENTER, "road")
    training_lines = [("6000", 1, [shop_tag, shop_tag])] * 3 + [
        ("6100", 1, [road_tag])
    ] * 3
    small.entry("history", "2024-05-01", *training_lines)
    small.entry(
        "ambiguous", "2024-05-01", ("6100", 1, [shop_tag, road_tag]), ("1000", -1)
    )
    small.entry("new", "2025-02-01", ("6000", 1, [road_tag]))
    small.add("ledger_account", id="6000", type="Expense", source_relation="other")
    small.entry("stranger", "2025-02-01", ("6000", 1), source_relation="other")
    suggestions_df = queries.suggest_cost_centers(spark, small.write())
    assert collect_sorted(
        suggestions_df,
        "journal_entry_id",
        "booked_cost_center",
        "suggested_cost_center",
    ) == [
        ("ambiguous", None, "road"),
        ("new", "road", "shop"),
        ("stranger", None, None),
    ]


@pytest.mark.parametrize("start", [date(2025, 1, 1), date(2025, 7, 1)])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_seasonal_naive_and_zero_baselines(
    spark, sample_data, scale, start
):
    folder = str(sample_data / scale)
    forecast_pdf = queries.forecast_monthly_spend(spark, folder, start).toPandas()
    mean_abs_spend = connect_duckdb(folder).sql(
        f"""SELECT ledger_currency_id, avg(abs(spend))::DOUBLE FROM (
            SELECT ledger_currency_id, sum(ledger_net_amount) AS spend
            FROM ({DEFINITIONS.statement("spend_rows")})
            WHERE accounting_date < '{start}' AND company_id IS NOT NULL
            GROUP BY source_relation, company_id, ledger_currency_id, month) GROUP BY ALL"""
    )
    spend_scale = forecast_pdf.ledger_currency_id.map(dict(mean_abs_spend.fetchall()))

    def compute_scaled_error(forecast):
        return ((forecast_pdf.actual_spend - forecast).abs() / spend_scale)[
            spend_scale > 0
        ].sum()

    assert compute_scaled_error(forecast_pdf.forecast_spend) < min(
        compute_scaled_error(forecast_pdf.last_year_spend), compute_scaled_error(0)
    )


def test_forecast_captures_trend_and_seasonality_without_data_leakage(spark, small):
    def simulate_spend(step):
        return round(1000 * 1.2 ** (step / 12) * (1.8 if step % 12 == 11 else 1), 2)

    for step in range(30):
        day = f"{2023 + step // 12}-{step % 12 + 1:02d}-10"
        small.entry(f"e{step}", day, ("6000", simulate_spend(step)))
    initial_forecast = collect_sorted(
        queries.forecast_monthly_spend(spark, small.write()), "month", "forecast_spend"
    )
    expected = [simulate_spend(step) for step in range(30, 36)]
    assert [amount for _, amount in initial_forecast] == pytest.approx(
        expected, rel=0.02
    )

    small.entry("windfall", "2025-07-01", ("6000", 1e9))
    small.entry("new company", "2025-08-01", ("6000", 5), company_id="south")
    rerun_df = queries.forecast_monthly_spend(spark, small.write())
    assert collect_sorted(rerun_df, "month", "forecast_spend") == initial_forecast
    assert collect_sorted(rerun_df, "month", "actual_spend", "last_year_spend")[0][
        1:
    ] == (1e9, simulate_spend(18))


def test_forecast_uses_full_history_and_weights_recent_spend_higher(spark, small):
    def get_forecast():
        return collect_sorted(
            queries.forecast_monthly_spend(spark, small.write()), "forecast_spend"
        )[0][0]

    small.entry("thirty months back", "2023-01-10", ("6000", 10_000))
    old_spend_forecast = get_forecast()
    small.entry("last month", "2025-06-10", ("6000", 10_000))
    assert 0 < old_spend_forecast < get_forecast() - old_spend_forecast


def test_posted_header_without_lines_is_ranked_as_line_count_anomaly(spark, small):
    for i in range(8):
        small.entry(f"routine {i}", "2025-01-15", ("6000", 1), ("2000", -1))
    small.header("hollow")
    small.header("draft", journal_entry_status="DRAFT")
    ranked_df = queries.score_unusual_entries(spark, small.write())
    actual = collect_sorted(
        ranked_df,
        "audit_rank",
        "journal_entry_id",
        "line_count",
        "main_reason",
        "score",
    )
    assert (len(actual), actual[0]) == (9, (1, "hollow", 0, "length", 3))


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, small):
    def add_bill(
        entry_id,
        amount=100,
        account="6000",
        created=datetime(2025, 1, 15, 10, tzinfo=UTC),
    ):
        lines = [(account, amount), ("2000", -amount)]
        small.entry(entry_id, "2025-01-15", *lines, creation_date=created)

    for i in range(60):
        add_bill(f"routine {i}", amount=70 + i % 50)
    add_bill("huge", amount=1_000_000)
    add_bill("strange account", account="4000")
    add_bill("months late", created=datetime(2025, 6, 11, 10, tzinfo=UTC))
    add_bill("at night", created=datetime(2025, 1, 15, 3, tzinfo=UTC))
    ranked_df = queries.score_unusual_entries(spark, small.write())
    assert collect_sorted(ranked_df, "audit_rank") == [(rank,) for rank in range(1, 65)]
    assert dict(
        collect_sorted(
            ranked_df.where("audit_rank <= 4"), "journal_entry_id", "main_reason"
        )
    ) == {
        "huge": "amount",
        "strange account": "account",
        "months late": "lag",
        "at night": "hour",
    }


def test_pattern_granularity_depends_on_frequency(spark, small):
    for i in range(6):
        small.entry(
            f"payment {i}", "2025-01-15", ("2000", 9), ("6000", 1), ("1000", -10)
        )
        small.entry(
            f"bill {i}", "2025-01-15", (("6000", "6100")[i % 2], 5), ("2000", -5)
        )
    small.entry("one-off", "2025-01-15", ("4000", 5), (None, -5))
    small.entry("wash", "2025-01-15", ("1000", 5), ("1000", -5))
    patterns_df = queries.cluster_posting_patterns(spark, small.write())
    assert Counter(
        collect_sorted(patterns_df, "pattern", "pattern_size", "is_recurring")
    ) == {
        ("Dr 2000 / Cr 1000", 6, True): 6,
        ("Dr expense / Cr 2000", 6, True): 6,
        ("Dr income / Cr unclassified", 1, False): 1,
        ("Dr nothing / Cr nothing", 1, False): 1,
    }


def test_clustering_yields_few_patterns_with_high_journal_source_purity(spark, sample):
    pattern_count, entry_count, purity = query_first_row(
        sample,
        queries.cluster_posting_patterns(spark, sample),
        """SELECT count(*), sum(members), sum(list_max(map_values(sources))) / sum(members)
        FROM (
            SELECT count(*) AS members, histogram(journal_source_id) AS sources
            FROM result
            JOIN (SELECT DISTINCT ON (source_relation, journal_entry_id) * FROM posted)
                USING (source_relation, journal_entry_id)
            GROUP BY pattern_id)""",
    )
    assert pattern_count < entry_count / 20
    assert purity > 0.8


@pytest.mark.parametrize(
    ("query", "expected_rows"),
    [
        (
            queries.suggest_account_codes,
            "FROM posted_current WHERE year(accounting_date) >= 2025",
        ),
        (queries.score_unusual_entries, POSTED_HEADERS_SQL),
        (queries.cluster_posting_patterns, POSTED_ENTRIES_SQL),
    ],
)
def test_messy_rows_are_not_dropped_or_duplicated(spark, messy, query, expected_rows):
    count_sql = f"SELECT count(*), (SELECT count(*) FROM ({expected_rows})) FROM result"
    actual, expected = query_first_row(messy, query(spark, messy), count_sql)
    assert actual == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.suggest_account_codes,
        queries.suggest_cost_centers,
        queries.forecast_monthly_spend,
        queries.score_unusual_entries,
        queries.cluster_posting_patterns,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, messy, query):
    expected = Counter(query(spark, messy).collect())
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        assert Counter(query(spark, messy).collect()) == expected
