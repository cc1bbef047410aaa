"""Money flows between accounts and between cost centers."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, when

from tallymill.analyses.spend import spend_lines
from tallymill.functions.amounts import sum_or_zero
from tallymill.layout import ENTRY_KEY, LINE_KEY, REVERSAL_LINKS
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.reports import tags
from tallymill.session import materialize
from tallymill.settings import COST_CENTER, tag_column
from tallymill.sources.books import Books


def entry_flows(
    ledger: DataFrame, scope_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Sum flows from each credited ``sender`` to each debited ``receiver`` by connection and scope.

    Journals do not record which credit funds which debit, so each entry's credits are allocated
    pro rata across its debits. Lines are netted by ``node_col`` first, so an entry collects at most
    one amount per account or cost center, regardless of how many lines it has.
    """
    entry_keys = [*ENTRY_KEY, *scope_cols]
    net_amounts = aggregate(
        ledger, [*entry_keys, f"{node_col} AS place"], net="sum(ledger_net_amount)"
    )
    node_struct = "struct(place, double(abs(net)) AS size)"
    entries = aggregate(
        net_amounts.where("net <> 0"),
        entry_keys,
        senders=f"collect_list(if(net < 0, {node_struct}, NULL))",
        receivers=f"collect_list(if(net > 0, {node_struct}, NULL))",
        received=f"double({sum_or_zero('net', 'net > 0')})",
    )
    passthrough_cols = ["source_relation", *scope_cols, "received"]
    credit_debit_pairs = entries.selectExpr(
        *passthrough_cols, "receivers", "explode(senders) AS credit"
    ).selectExpr(*passthrough_cols, "credit", "explode(receivers) AS debit")
    return aggregate(
        credit_debit_pairs,
        [
            "source_relation",
            *scope_cols,
            "credit.place AS sender",
            "debit.place AS receiver",
        ],
        entry_count="count(*)",
        amount="sum(credit.size * debit.size / received)",
    )


def account_flows(ledger: DataFrame) -> DataFrame:
    """Return the total amount and entry count for each credit/debit account pair."""
    return entry_flows(
        ledger, ["ledger_currency_id"], "ledger_account_code"
    ).withColumnsRenamed(
        {"sender": "credit_account_code", "receiver": "debit_account_code"}
    )


def reciprocal_cost_allocation(
    ledger: DataFrame, books: Books, allocation_source: str
) -> DataFrame:
    """Allocate all service center spend to final cost centers using the reciprocal method.

    Service relationships and proportions come from entries in the allocation journal source,
    excluding reversed entries and reversals. A center with any outgoing allocation is a service
    center. The exception is a closed group of centers that only serve each other: there, a center
    that receives at least as much from the others as it allocates is final.

    All other spend is direct cost. A line with several distinct cost centers is split equally
    between them, and spend without a cost center remains unallocated under a null center.

    Returns one row per company, currency and cost center, where ``direct_cost`` plus
    ``received_cost`` minus ``passed_on_cost`` equals ``final_cost``.
    """
    scope_cols = ["company_id", "ledger_currency_id"]
    company_keys = ["source_relation", *scope_cols]
    tag_links = books.staged("journal_entry_line_worktag")
    cost_center_col = tag_column(COST_CENTER)
    line_tags = tags.pivot_tags_distinct(
        tag_links, tags.build_tag_lookup(books), LINE_KEY, [COST_CENTER]
    )
    is_allocation = col("journal_source_id") == allocation_source
    exploded_lines = (
        tags.attach_tags(spend_lines(ledger), line_tags, LINE_KEY)
        .withColumn("allocation", when(is_allocation, col(ENTRY_KEY[0])))
        .where(f"allocation IS NULL OR coalesce({', '.join(REVERSAL_LINKS)}) IS NULL")
        .withColumn("center", explode_outer(cost_center_col))
    )
    # Allocation entries keep their id. All others are aggregated to one total per cost center.
    costs = aggregate(
        exploded_lines,
        [*company_keys, "allocation AS journal_entry_id", "center"],
        ledger_net_amount=f"sum(ledger_net_amount / greatest(size({cost_center_col}), 1))",
    )
    costs = materialize(costs, "center-costs")
    direct_costs = costs.where("journal_entry_id IS NULL").selectExpr(
        *company_keys, "center AS receiver", "double(ledger_net_amount) AS amount"
    )
    allocations = costs.where("journal_entry_id IS NOT NULL AND center IS NOT NULL")
    service_flows = entry_flows(allocations, scope_cols, "center").drop("entry_count")
    return _solve_allocations(
        union_by_name([direct_costs, service_flows]), company_keys
    )


def _solve_allocations(amounts: DataFrame, company_keys: list[str]) -> DataFrame:
    """Solve each company's linear system. Rows with a null sender are direct costs.

    A system has one unknown per service center, so its size is bounded by the master data. It is
    always solvable, because centers in a closed group cannot all allocate more than they receive.
    """

    def in_closed_component(senders: np.ndarray, receivers: np.ndarray) -> np.ndarray:
        """Flag flows whose sender is in a strongly connected component with no outgoing edges."""
        sender_index = pd.Index(np.unique(senders))
        src = sender_index.get_indexer(senders)
        dst = sender_index.get_indexer(receivers)
        # The last row and column represent all centers with no outgoing flows.
        reachability = np.identity(len(sender_index) + 1)
        reachability[src, dst] = 1
        for _ in range(len(sender_index).bit_length()):
            reachability = np.sign(reachability @ reachability)
        return (reachability <= reachability.T).all(axis=1)[src]

    def solve_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sender", "receiver"])
        flows = pdf[pdf.sender.notna()]
        costs = pdf[pdf.sender.isna()]
        centers = pd.Index(pd.concat([pdf.receiver, flows.sender]).unique())
        senders = centers.get_indexer(flows.sender)
        receivers = centers.get_indexer(flows.receiver)
        flow_amounts = flows.amount.to_numpy()

        def sum_by_center(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(indices, weights, len(centers)).astype(float)

        direct_costs = sum_by_center(
            centers.get_indexer(costs.receiver), costs.amount.to_numpy()
        )
        outflow = sum_by_center(senders, flow_amounts)
        component_inflow = sum_by_center(
            receivers, flow_amounts * in_closed_component(senders, receivers)
        )
        is_service = outflow > component_inflow * (1 + 1e-9)
        allocation_ratios = flow_amounts / outflow[senders]

        service_index = np.cumsum(is_service) - 1
        is_inter_service = is_service[senders] & is_service[receivers]
        coefficients = np.identity(is_service.sum())
        coefficients[
            service_index[receivers[is_inter_service]],
            service_index[senders[is_inter_service]],
        ] -= allocation_ratios[is_inter_service]
        allocated_costs = np.zeros(len(centers))
        allocated_costs[is_service] = np.linalg.solve(
            coefficients, direct_costs[is_service]
        )
        received_costs = sum_by_center(
            receivers, allocation_ratios * allocated_costs[senders]
        )
        return pd.DataFrame(
            {
                **dict(zip(company_keys, key, strict=True)),
                "cost_center": centers,
                "is_service": is_service,
                "direct_cost": direct_costs,
                "received_cost": received_costs,
                "passed_on_cost": allocated_costs,
                "final_cost": np.where(is_service, 0.0, direct_costs + received_costs),
            }
        ).round(4)

    schema = (
        f"{', '.join(f'{name} string' for name in company_keys)}, cost_center string,"
        " is_service boolean, direct_cost double, received_cost double, passed_on_cost double,"
        " final_cost double"
    )
    return amounts.groupBy(*company_keys).applyInPandas(solve_group, schema)
