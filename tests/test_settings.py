import pytest

from tallymill import Connection, Settings, Sources
from tallymill.settings import tag_columns

BUDGET_SETTINGS = {"fiscal_calendar": True, "business_plans": True}


def test_tag_types_are_normalized_to_column_names():
    assert tag_columns([" Fund_Reference_ID ", "Sales Channel", "2nd-tier (old)"]) == {
        "fund_reference_id": "Fund_Reference_ID",
        "sales_channel": "Sales Channel",
        "_2nd_tier_old": "2nd-tier (old)",
    }


def test_tag_columns_skips_blanks_and_keeps_first_spelling():
    assert tag_columns([None, " ", "Cost Center", "Cost_Center"]) == {
        "cost_center": "Cost Center"
    }


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        ({"posted_statuses": []}, "empty"),
        ({"posted_statuses": "POSTED"}, "must be a list"),
        ({"ledger_tag_types": ["Company ID"]}, "would hide"),
        ({"ledger_tag_types": ["???"]}, "no ASCII letter"),
        ({"budget_tag_types": ["organization_reference_id"]}, "several organizations"),
        (
            {"budget_tag_types": [" Custom_Organization_Reference_ID"]},
            "several organizations",
        ),
        (
            {
                "ledger_tag_types": ["Cost Center"],
                "budget_tag_types": ["Cost_Center"],
                **BUDGET_SETTINGS,
            },
            "share the column",
        ),
    ],
)
def test_invalid_settings_are_rejected(choices, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**choices)


def test_ledger_and_budget_tag_types_may_differ_in_case():
    assert Settings(
        ledger_tag_types=["Region"], budget_tag_types=["REGION"], **BUDGET_SETTINGS
    )


@pytest.mark.parametrize("names", [[], [None, "b"], ["a", "A"]])
def test_missing_or_ambiguous_connections_are_rejected(names):
    with pytest.raises(ValueError, match="connection"):
        Sources([Connection("somewhere", name) for name in names])
