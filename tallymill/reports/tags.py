"""Resolve and pivot tags: typed labels such as cost center or project on journal and plan lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit, lower, try_element_at

from tallymill.functions.keys import listed
from tallymill.layout import ENTRY_KEY, LINE_KEY, PLAN_LINE_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import (
    is_broadcastable,
    join_aggregated,
    join_lookup,
    sift,
)
from tallymill.session import materialize
from tallymill.settings import tag_columns
from tallymill.sources.books import Books

# Delimiter for multi-valued tag columns. The values themselves may contain commas.
CELL_SEPARATOR = " | "

_CELL_SQL_TEMPLATE = f"array_join(nullif(sort_array(collect_list({{value}})), array()), '{CELL_SEPARATOR}')"

# Lines are joined to their tags in buckets of 64. Few entries span more than one bucket.
_LINE_BUCKET_SQL = "coalesce(journal_entry_line_index DIV 64, 0)"
_LINE_BUCKET_KEY = [*ENTRY_KEY, "_page"]


def build_tag_lookup(books: Books) -> DataFrame:
    """Union built-in and custom tags into one lookup. An id may have multiple types or values."""
    built_in = books.staged("worktag").selectExpr(
        "source_relation",
        "worktag_id",
        "worktag_type",
        "worktag_value",
        "false AS is_custom",
    )
    custom = books.staged("custom_worktag").selectExpr(
        "source_relation",
        "custom_worktag_id AS worktag_id",
        "configuration_code AS worktag_type",
        "custom_worktag_value AS worktag_value",
        "true AS is_custom",
    )
    return built_in.unionByName(custom)


def filter_tags_by_type(tags: DataFrame, tag_types: Sequence[str]) -> DataFrame:
    """Return tags with a non-null value and a type in ``tag_types`` (case-insensitive).

    Adds ``type_number``, the 1-based position of the tag's type in ``tag_types``.
    """
    requested_types = lit([tag_type.lower() for tag_type in tag_types]).cast(
        "array<string>"
    )
    type_number = array_position(requested_types, lower("worktag_type"))
    return tags.withColumn("type_number", type_number).filter(
        "type_number > 0 AND worktag_value IS NOT NULL"
    )


def resolve_tags(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner join links to tags, returning one row per match. Links to unknown ids are dropped."""
    return join_lookup(links, tags, "worktag_id", how="inner")


def pivot_tags_multi(
    links: DataFrame,
    tags: DataFrame,
    key: Sequence[str],
    tag_types: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot tags to one column per type, concatenating each key's sorted values.

    Duplicates are kept, and each aggregation collects only one line's values for one type.
    ``partition_by`` is a subset of the key by which the result can later be grouped without
    another shuffle.
    """
    tag_values = _resolve_tag_values(links, tags, key, tag_types)
    if partition_by:
        tag_values = tag_values.repartition(*partition_by)
    return _cells(tag_values, key, tag_types, _CELL_SQL_TEMPLATE)


def pivot_tags_single(
    links: DataFrame, tags: DataFrame, key: Sequence[str], tag_types: Sequence[str]
) -> DataFrame:
    """Pivot tags to one column per type with each key's max value, for use as a grouping key."""
    return _pivot_tags(links, tags, key, tag_types, "max({value})")


def pivot_tags_single_value(
    links: DataFrame, tags: DataFrame, key: Sequence[str], tag_types: Sequence[str]
) -> DataFrame:
    """Pivot tags to one column per type, null unless the key has exactly one distinct value."""
    agg_template = "if(min({value}) = max({value}), max({value}), NULL)"
    return _pivot_tags(links, tags, key, tag_types, agg_template)


def pivot_tags_distinct(
    links: DataFrame, tags: DataFrame, key: Sequence[str], tag_types: Sequence[str]
) -> DataFrame:
    """Pivot tags to one array column per type with each key's distinct, non-empty values."""
    return _pivot_tags(links, tags, key, tag_types, "collect_set(nullif({value}, ''))")


def _pivot_tags(
    links: DataFrame,
    tags: DataFrame,
    key: Sequence[str],
    tag_types: Sequence[str],
    agg_template: str,
) -> DataFrame:
    return _cells(
        _resolve_tag_values(links, tags, key, tag_types), key, tag_types, agg_template
    )


def _resolve_tag_values(
    links: DataFrame, tags: DataFrame, key: Sequence[str], tag_types: Sequence[str]
) -> DataFrame:
    """Join links to tag values, filtering out null keys and unrequested types before any shuffle.

    If the filtered lookup is estimated to be too large to broadcast, it is materialized first so
    that the join is planned using its actual size.
    """
    links = links.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    lookup_df = filter_tags_by_type(tags, list(tag_columns(tag_types).values())).select(
        "source_relation", "worktag_id", "type_number", "worktag_value"
    )
    return resolve_tags(
        links,
        lookup_df if is_broadcastable(lookup_df) else materialize(lookup_df, "tags"),
    )


def _cells(
    tag_values: DataFrame,
    key: Sequence[str],
    tag_types: Sequence[str],
    agg_template: str,
) -> DataFrame:
    agg_exprs = {
        column: agg_template.format(
            value=f"if(type_number = {type_number}, worktag_value, NULL)"
        )
        for type_number, column in enumerate(tag_columns(tag_types), start=1)
    }
    return aggregate(tag_values, key, **agg_exprs)


def attach_tags(
    lines: DataFrame, pivoted_tags: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add pivoted tag columns to lines. Untagged lines get nulls."""
    return join_aggregated(lines, pivoted_tags, key)


def with_journal_tags(
    lines: DataFrame, books: Books, tag_types: Sequence[str]
) -> DataFrame:
    """Add a multi-valued column per tag type to journal lines, skipping existing columns."""
    existing_columns = set(lines.columns)
    missing_types = [
        name
        for column, name in tag_columns(tag_types).items()
        if column not in existing_columns
    ]
    if not missing_types:
        return lines
    links = books.staged("journal_entry_line_worktag")
    pivoted_tags = pivot_tags_multi(
        links, build_tag_lookup(books), LINE_KEY, missing_types
    )
    return attach_tags(lines, pivoted_tags, LINE_KEY)


def join_headers_and_tags(
    lines: DataFrame, headers: DataFrame, books: Books, tag_types: Sequence[str]
) -> DataFrame:
    """Join lines to their headers and add a column per tag type, shuffling the lines only once.

    Both joins use the entry and line bucket as the join key. Headers are replicated per bucket and
    tags are collected into a map per bucket, so very large entries are spread across tasks to avoid
    skew. Tag values are repartitioned by bucket up front, so the pivot and the map aggregation
    share one shuffle.
    """
    columns = tag_columns(tag_types)
    if not columns:
        return lines.join(headers, ENTRY_KEY)
    lines = lines.withColumn("_page", expr(_LINE_BUCKET_SQL))
    extra_buckets = lines.filter("_page <> 0").select(_LINE_BUCKET_KEY).distinct()
    replicated_headers = sift(headers, extra_buckets.select(ENTRY_KEY)).join(
        extra_buckets, ENTRY_KEY
    )
    bucket_headers = union_by_name(
        [headers.withColumn("_page", lit(0)), replicated_headers]
    )

    links = books.staged("journal_entry_line_worktag").withColumn(
        "_page", expr(_LINE_BUCKET_SQL)
    )
    map_entry_expr = f"struct(journal_entry_line_index, struct({listed(columns)}))"
    tag_maps = aggregate(
        pivot_tags_multi(
            links,
            build_tag_lookup(books),
            [*LINE_KEY, "_page"],
            tag_types,
            _LINE_BUCKET_KEY,
        ),
        _LINE_BUCKET_KEY,
        _cells=f"map_from_entries(collect_list({map_entry_expr}))",
    )
    line_tags = try_element_at("_cells", "journal_entry_line_index")
    joined_df = join_aggregated(
        lines.join(bucket_headers, _LINE_BUCKET_KEY), tag_maps, _LINE_BUCKET_KEY
    )
    return joined_df.withColumns({name: line_tags[name] for name in columns}).drop(
        "_page", "_cells"
    )


def get_plan_tag_links(books: Books) -> tuple[DataFrame, list[str]]:
    """Return the links from plan lines to tags, and the key that joins them to the lines.

    When tag ids are stored as an array on the line, the array is the join key. Rows with duplicate
    line keys therefore keep their own tags, and an array shared by many lines is resolved once.
    """
    if books.settings.plan_tag_table:
        return books.staged("business_plan_line_worktag"), PLAN_LINE_KEY
    key = ["worktag_ids", "source_relation"]
    tag_arrays = books.staged("business_plan_entry_line").selectExpr(*key).distinct()
    return tag_arrays.selectExpr(*key, "explode(worktag_ids) AS worktag_id"), key


def with_plan_tags(
    lines: DataFrame, books: Books, tag_types: Sequence[str]
) -> DataFrame:
    """Add a single-valued column per tag type to plan lines."""
    if not tag_columns(tag_types):
        return lines
    links, key = get_plan_tag_links(books)
    return attach_tags(
        lines, pivot_tags_single(links, build_tag_lookup(books), key, tag_types), key
    )
