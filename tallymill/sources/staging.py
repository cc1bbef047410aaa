"""Staging: apply entity-specific column names, cast amounts to decimals and drop soft deletes.

Nothing is trimmed or deduplicated here. Duplicate keys are reported by the audits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.keys import quoted
from tallymill.operators.versions import version_rank_sql
from tallymill.sources.schemas import Field, Table

# Explodes the worktag arrays on staged plan lines to match the staged link table's schema.
PLAN_TAG_LINK_COLUMNS = (
    "source_relation",
    "business_plan_detail_id",
    "business_plan_detail_index",
    "business_plan_entry_line_index",
    "explode(worktag_ids) AS worktag_id",
    "synced_at",
)


def standardize_columns(
    raw_df: DataFrame, table: Table, *extra_exprs: str
) -> DataFrame:
    """Apply staged column names, including ``is_deleted``, to a conformed table. Keeps all rows."""
    return raw_df.selectExpr(*_build_rename_exprs(table), *extra_exprs)


def cast_exact_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast a table's amounts to decimals and its year numbers to integers."""
    casts = {
        field.staged_name: expr(_exact(field))
        for field in table.fields
        if field.narrow_to
    }
    return df.withColumns(casts) if casts else df


def drop_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``is_deleted`` flag."""
    return df.filter("NOT is_deleted").drop("is_deleted")


def explode_plan_tags(plan_lines_df: DataFrame) -> DataFrame:
    """Explode each staged plan line's worktag array into one row per element."""
    return plan_lines_df.selectExpr(*PLAN_TAG_LINK_COLUMNS)


def build_staging_sql(raw_sql: str, table: Table, latest_only: bool) -> str:
    """Build a view definition that applies all staging steps to the conformed table's query."""
    subquery = f"SELECT {', '.join(_build_rename_exprs(table))} FROM ({raw_sql})"
    predicate = "NOT is_deleted"
    if table.versioned and latest_only:
        key_cols = [*table.staged_names(table.key), "source_relation"]
        subquery = f"SELECT *, {version_rank_sql(key_cols)} AS _age FROM ({subquery})"
        predicate += " AND _age = 1"
    select_exprs = (f"{_exact(field)} AS {field.staged_name}" for field in table.fields)
    return f"SELECT source_relation, {', '.join(select_exprs)}, synced_at FROM ({subquery}) WHERE {predicate}"


def _build_rename_exprs(table: Table) -> list[str]:
    return [
        "source_relation",
        *(f"{quoted(field.name)} AS {field.staged_name}" for field in table.fields),
        "_synced AS synced_at",
        "_deleted IS TRUE AS is_deleted",
    ]


def _exact(field: Field) -> str:
    name = field.staged_name
    return f"try_cast({name} AS {field.narrow_to})" if field.narrow_to else name
