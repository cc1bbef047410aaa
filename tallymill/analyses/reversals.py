"""Analyses of journal entry reversals and linked entries."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallymill.functions.amounts import CENT, sum_or_zero
from tallymill.layout import ENTRY_KEY, REVERSAL_LINKS
from tallymill.operators.frames import aggregate
from tallymill.operators.graphs import connected_components, resolve_roots
from tallymill.operators.joins import join_null_safe, join_aggregated
from tallymill.session import materialize

_REVERSAL_KEY = ["reversal_entry_id", "source_relation"]
_ORIGINAL_KEY = ["original_entry_id", "source_relation"]


def reversal_pairs(
    ledger: DataFrame, entries: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Pair each reversal with its original entry and flag whether they offset on every account.

    ``entries`` holds the ledger's headers. Their reversal links are used to filter the ledger
    to the few relevant lines before aggregating.
    """
    links_expr = """stack(2,
        'cancel', cancel_reverses_journal_entry_id,
        'functional', functional_reverses_journal_entry_id
    ) AS (kind, original_entry_id)"""
    pairs = (
        entries.selectExpr(
            "source_relation", "journal_entry_id AS reversal_entry_id", links_expr
        )
        .filter("original_entry_id IS NOT NULL")
        .distinct()
    )
    pairs = materialize(pairs, "reversal-links")
    paired_entry_keys = pairs.selectExpr(
        "source_relation",
        "explode(array(reversal_entry_id, original_entry_id)) AS journal_entry_id",
    )
    net_amounts = aggregate(
        join_aggregated(ledger, paired_entry_keys.distinct(), ENTRY_KEY, "left_semi"),
        [*ENTRY_KEY, "ledger_account_code"],
        dated="min(accounting_date)",
        debits=sum_or_zero("ledger_debit_amount"),
        net="sum(ledger_net_amount)",
    )
    return _compare_pairs(pairs, materialize(net_amounts, "reversal-nets"), tolerance)


def _compare_pairs(
    pairs: DataFrame, net_amounts: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Check whether each reversal offsets its original entry within ``tolerance``.

    Joins from the reversal's accounts only and counts how many of the original's accounts match.
    This avoids fanning out all accounts of an original that is referenced by many reversals.
    """
    original_amounts = net_amounts.selectExpr(
        "source_relation",
        "journal_entry_id AS original_entry_id",
        "ledger_account_code",
        "net AS original_net",
    )
    reversal_amounts = pairs.join(
        net_amounts.withColumnRenamed("journal_entry_id", _REVERSAL_KEY[0]),
        _REVERSAL_KEY,
    )
    reversals = aggregate(
        join_null_safe(
            reversal_amounts,
            original_amounts,
            [*_ORIGINAL_KEY, "ledger_account_code"],
            "left",
        ),
        pairs.columns,
        reversal_date="min(dated)",
        reversal_debits="sum(debits)",
        cancels=f"bool_and(abs(net + coalesce(original_net, 0)) <= {tolerance})",
        reached=f"count_if(abs(original_net) > {tolerance})",
    )
    originals = aggregate(
        net_amounts,
        ["journal_entry_id AS original_entry_id", "source_relation"],
        original_date="min(dated)",
        original_debits="sum(debits)",
        to_reach=f"count_if(abs(net) > {tolerance})",
    )
    return join_aggregated(reversals, originals, _ORIGINAL_KEY).selectExpr(
        *pairs.columns,
        "reversal_date",
        "original_date",
        "reversal_debits",
        "original_debits",
        "if(to_reach IS NULL, NULL, cancels AND reached = to_reach) AS fully_offset",
    )


def reversal_chains(headers: DataFrame) -> DataFrame:
    """Resolve each reversal to the root entry of its chain. Requires current header versions."""
    nodes = headers.selectExpr(
        "source_relation",
        "journal_entry_id AS node",
        "coalesce(cancel_reverses_journal_entry_id, functional_reverses_journal_entry_id) AS link",
    )
    return resolve_roots(nodes).withColumnsRenamed(
        {"node": "journal_entry_id", "root": "root_entry_id"}
    )


def linked_entry_groups(headers: DataFrame) -> DataFrame:
    """Group entries into connected components linked by reversals or shared external references.

    Entries that share a reference are first collapsed into one node with a single aggregation, so
    the graph search only handles the few reversal links between different nodes. Requires current
    header versions.
    """
    entries = materialize(_group_by_reference(headers), "entry-bundles")
    links = entries.selectExpr(
        "source_relation", "node AS other", "explode(links) AS journal_entry_id"
    )
    components = connected_components(links.join(entries, ENTRY_KEY))
    members = entries.join(components, ["node", "source_relation"], "left").selectExpr(
        "source_relation", "journal_entry_id", "coalesce(component, node) AS group_id"
    )
    group_key = ["group_id", "source_relation"]
    group_sizes = aggregate(members, group_key, group_size="count(*)")
    return join_aggregated(members, group_sizes, group_key).selectExpr(
        *members.columns, "group_size"
    )


def _group_by_reference(headers: DataFrame) -> DataFrame:
    """Return each entry's reversal ``links`` and ``node``, the lowest id sharing its reference."""
    reference_key = ["external_reference_id", "company_id", "source_relation"]
    reference_groups = aggregate(
        headers.filter("company_id <> '' AND external_reference_id <> ''"),
        reference_key,
        first_entry_id="min(journal_entry_id)",
    )
    return join_aggregated(headers, reference_groups, reference_key).selectExpr(
        *ENTRY_KEY,
        "coalesce(first_entry_id, journal_entry_id) AS node",
        f"array_compact(array({', '.join(REVERSAL_LINKS)})) AS links",
    )
