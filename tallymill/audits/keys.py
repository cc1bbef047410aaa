"""Uniqueness and not-null tests. Keys are not enforced, and duplicates cause join fan-out."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.functions.amounts import sum_or_zero
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import CANDIDATE_COLUMN, mark_duplicate_candidates
from tallymill.reports.publish import BALANCES, BUDGET, LEDGER
from tallymill.sources.books import PLAN_LINKS, Books
from tallymill.sources.schemas import TABLES, Table

_MAX_KEY_COLUMNS = max(len(table.key) for table in TABLES.values())


@dataclass(frozen=True)
class ReportKeys:
    """A report's unique ID and not-null columns. Nulls in ``expected`` columns are only warnings."""

    id_column: str
    required: tuple[str, ...]
    expected: tuple[str, ...] = ()


REPORT_KEYS = {
    LEDGER: ReportKeys(
        "general_ledger_id", ("journal_entry_id", "journal_entry_line_index")
    ),
    BALANCES: ReportKeys("general_ledger_by_period_id", ("period_first_day",)),
    BUDGET: ReportKeys(
        "budget_vs_actuals_id",
        ("ledger_account_id", "fiscal_schedule_id"),
        ("company_id",),
    ),
}


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once in ``df``, with their ``row_count``."""
    return aggregate(df, key_columns, row_count="count(*)").filter("row_count > 1")


def count_nulls(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count nulls per column in a single pass. ``columns`` maps output labels to column names."""
    map_args = ", ".join(
        f"'{label}', count_if({name} IS NULL)" for label, name in columns.items()
    )
    return (
        aggregate(df, [], checked_rows="count(*)", counts=f"map({map_args})")
        .selectExpr("checked_rows", "explode(counts) AS (column_name, null_rows)")
        .selectExpr("column_name", "checked_rows", "null_rows")
    )


def duplicate_keys(books: Books) -> DataFrame:
    """Return the duplicate keys of every staged table, with the key columns cast to strings."""
    findings = []
    for table in books.staged_tables:
        key_columns = table.staged_names(table.key)
        key_exprs = key_columns + ["NULL"] * (_MAX_KEY_COLUMNS - len(key_columns))
        findings.append(
            find_duplicate_keys(
                books.staged(table.name), [*key_columns, "source_relation"]
            ).selectExpr(
                f"'{table.name}' AS table_name",
                "source_relation",
                *(
                    f"string({expr}) AS key_{index}"
                    for index, expr in enumerate(key_exprs, start=1)
                ),
                "row_count",
            )
        )
    return union_by_name(findings)


def null_keys(books: Books) -> DataFrame:
    """Return the null count of each required staged column, labelled by its source column name."""
    return union_by_name(
        count_nulls(
            books.staged(table.name), _required_columns(books, table)
        ).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in books.staged_tables
    )


def _required_columns(books: Books, table: Table) -> dict[str, str]:
    labels = list(table.required)
    if table is PLAN_LINKS and not books.settings.plan_tag_table:
        # Links embedded in the plan line use that line's index column.
        labels[labels.index("business_plan_entry_line_index")] = "index"
    return dict(zip(labels, table.staged_names(table.required), strict=True))


def staging_key_tests(books: Books) -> DataFrame:
    """Return one row per key test on the staged tables, with its ``failures`` and ``status``."""
    return union_by_name(
        _run_key_tests(
            books.staged(table.name),
            [*table.staged_names(table.key), "source_relation"],
            _required_columns(books, table),
        ).selectExpr("'staging' AS layer", f"'{table.name}' AS table_name", "*")
        for table in books.staged_tables
    )


def report_key_tests(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key test on the given reports, with its ``failures`` and ``status``."""
    results = []
    for name, report in reports.items():
        keys = REPORT_KEYS[name]
        not_null = {
            column: column
            for column in (keys.id_column, *keys.required, *keys.expected)
        }
        test_results = _run_key_tests(report, [keys.id_column], not_null, keys.expected)
        results.append(
            test_results.selectExpr("'report' AS layer", f"'{name}' AS table_name", "*")
        )
    return union_by_name(results)


def _run_key_tests(
    df: DataFrame,
    key: Sequence[str],
    not_null: Mapping[str, str],
    warn_only: Sequence[str] = (),
) -> DataFrame:
    """Run a table's uniqueness and not-null tests, counting keys and nulls in one aggregation.

    Only duplicate candidates, identified by key hash, are grouped by key. All other rows share a
    single group, which is partially aggregated within each task.
    """
    null_counts = {
        f"no_{label}": f"count_if({column} IS NULL)"
        for label, column in not_null.items()
    }
    group_by = [
        CANDIDATE_COLUMN,
        *(f"if({CANDIDATE_COLUMN}, {name}, NULL) AS _{name}" for name in key),
    ]
    key_counts = aggregate(
        mark_duplicate_candidates(df, key), group_by, copies="count(*)", **null_counts
    )
    key_name = f"'{key[0]}'" if len(key) == 1 else "string(NULL)"
    test_exprs = [
        f"({key_name}, 'unique', count_if({CANDIDATE_COLUMN} AND copies > 1), 'error')"
    ]
    for label in not_null:
        severity = "warn" if label in warn_only else "error"
        test_exprs.append(
            f"('{label}', 'not_null', {sum_or_zero(f'no_{label}')}, '{severity}')"
        )
    return (
        aggregate(
            key_counts,
            [],
            checked_rows=sum_or_zero("copies"),
            tests=f"array({', '.join(test_exprs)})",
        )
        .selectExpr(
            "checked_rows", "inline(tests) AS (column_name, test, failures, severity)"
        )
        .selectExpr(
            "column_name",
            "test",
            "checked_rows",
            "failures",
            "if(failures = 0, 'pass', severity) AS status",
        )
    )
