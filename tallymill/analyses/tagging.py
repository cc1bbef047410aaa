"""Tag usage statistics to help choose report columns and budget keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.amounts import sum_or_zero
from tallymill.layout import LINE_KEY
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import join_lookup
from tallymill.reports.ledger import get_posted_lines
from tallymill.reports.tags import (
    attach_tags,
    get_plan_tag_links,
    resolve_tags,
    build_tag_lookup,
)
from tallymill.session import materialize
from tallymill.sources.books import Books


def available_tag_types(tags: DataFrame, links: DataFrame) -> DataFrame:
    """Count ids, values and journal links per tag type, preserving the type's original spelling."""
    tag_type_key = ["source_relation", "is_custom", "worktag_type"]
    link_counts = aggregate(links, ["worktag_id", "source_relation"], links="count(*)")
    # An id with multiple values has multiple rows. Flag one so that the id is counted once.
    is_first = f"row_number() OVER (PARTITION BY worktag_id, {', '.join(tag_type_key)} ORDER BY 1) = 1"
    tag_usage = tags.selectExpr("*", f"{is_first} AS is_first").join(
        link_counts, ["worktag_id", "source_relation"], "left"
    )
    return aggregate(
        tag_usage,
        tag_type_key,
        tag_ids="count_if(is_first)",
        tag_values="count(DISTINCT worktag_value)",
        link_count=sum_or_zero("links", "is_first"),
    )


def tag_coverage(books: Books) -> DataFrame:
    """Count tagged and multi-valued lines per tag type, for both posted lines and plan lines."""
    tags = (
        build_tag_lookup(books)
        .filter("worktag_type IS NOT NULL AND worktag_value IS NOT NULL")
        .selectExpr("*", "lower(worktag_type) AS tag_type")
    )
    links = books.staged("journal_entry_line_worktag")
    coverage_dfs = [
        _compute_tag_coverage(
            "actual", get_posted_lines(books), resolve_tags(links, tags), LINE_KEY
        )
    ]
    if books.settings.business_plans:
        plan_lines = books.staged("business_plan_entry_line")
        links, key = get_plan_tag_links(books)
        coverage_dfs.append(
            _compute_tag_coverage("budget", plan_lines, resolve_tags(links, tags), key)
        )
    return union_by_name(coverage_dfs)


def _compute_tag_coverage(
    side: str, lines: DataFrame, tag_values: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute coverage per tag type for either actual or budget lines.

    Lines are grouped by ``mix``, an array that lists each tag type once per distinct value. Every
    group is also counted under a null tag type, which gives the total without a second pass.
    """
    tag_types_expr = "sort_array(collect_set(struct(tag_type, worktag_value)).tag_type)"
    combination_counts = aggregate(
        attach_tags(lines, aggregate(tag_values, key, mix=tag_types_expr), key),
        ["source_relation", "coalesce(mix, array()) AS mix"],
        lines="count(*)",
    )
    type_counts = aggregate(
        combination_counts.selectExpr(
            "*", "explode(array_union(mix, array(NULL))) AS tag_type"
        ),
        ["source_relation", "tag_type"],
        tagged_lines="sum(lines)",
        multi_valued_lines=sum_or_zero(
            "lines", "size(filter(mix, other -> other = tag_type)) > 1"
        ),
    )
    total_lines = "max(tagged_lines) OVER (PARTITION BY source_relation)"
    return (
        type_counts.selectExpr("*", f"{total_lines} AS total_lines")
        .filter("tag_type IS NOT NULL")
        .selectExpr(
            "source_relation",
            f"'{side}' AS side",
            "tag_type",
            "total_lines",
            "tagged_lines",
            "multi_valued_lines",
            "tagged_lines / total_lines AS coverage",
        )
    )


def frequent_tag_pairs(links: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find tag pairs that co-occur on at least ``min_support`` of a connection's tagged lines.

    Uses Apriori pruning (Agrawal and Srikant, 1994): a pair is no more frequent than either of its
    tags, and few tags can be frequent. Infrequent tags are dropped before collecting each line's
    tags, and lines with the same tag set are grouped before generating pairs. Counts are exact.
    """
    links = links.filter(
        "journal_entry_line_index IS NOT NULL AND worktag_id IS NOT NULL"
    )
    thresholds = aggregate(
        links.selectExpr(*LINE_KEY).distinct(),
        ["source_relation"],
        needed=f"bigint(ceil(count(*) * {min_support}))",
    )
    link_counts = aggregate(links, ["worktag_id", "source_relation"], uses="count(*)")
    frequent_tags = materialize(
        link_counts.join(thresholds, "source_relation").filter("uses >= needed"),
        "frequent-tags",
    )
    line_tags = aggregate(
        join_lookup(links, frequent_tags, "worktag_id", how="inner"),
        [*LINE_KEY, "needed"],
        ids="sort_array(collect_set(worktag_id))",
    )
    tag_set_counts = aggregate(
        line_tags.filter("size(ids) > 1"),
        ["source_relation", "needed", "ids"],
        lines="count(*)",
    )
    pairs = tag_set_counts.selectExpr(
        "*", "posexplode(ids) AS (position, worktag_id_a)"
    ).selectExpr("*", "explode(slice(ids, position + 2, size(ids))) AS worktag_id_b")
    pair_counts = aggregate(
        pairs,
        ["source_relation", "worktag_id_a", "worktag_id_b", "needed"],
        line_estimate="sum(lines)",
    )
    return pair_counts.filter("line_estimate >= needed").drop("needed")
