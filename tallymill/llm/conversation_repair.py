"""Repair conversations so that user and assistant turns alternate after at most one system turn.

Spark flags defective turns and encodes each conversation as a shape, with one character per turn.
Only shapes are sent to Python, where :mod:`edit_trails` computes the minimum-cost edits once per
distinct shape. Spark then applies the edits.

A conversation too large for one task is split into parts. Each part computes its minimum edit cost
for every pair of entry and exit states. A pass over this small set of costs selects the boundary
states, and the parts are then repaired in parallel. The edits are identical to those for the
unsplit conversation.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, rtrim, substring, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm import edit_trails
from tallymill.llm.columns import WHITE_SPACE
from tallymill.llm.turns import (
    TURN_ORDER,
    read_turns,
    split_by_conversation_size,
    with_row_ids,
)
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_aggregated
from tallymill.operators.ordered import with_running_total
from tallymill.session import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Add 1 KiB of overhead per turn, which also caps the number of turns in a part.
_TURN_BYTES_EXPR = "1024L + octet_length(role) + octet_length(text)"

_EDIT_PLAN_SCHEMA = "cost long, audit string, kept array<struct<place: int, role: string, edit: string>>"


def repair_conversations(
    conversations_df: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_bytes: int = 4_000_000,
) -> DataFrame:
    """Return each conversation's repaired ``turns``, defect counts, edit ``cost`` and ``audit``.

    A turn gets the first defect that applies: ``blank`` if it contains only whitespace,
    ``duplicate`` if an earlier turn has the same role and text, or ``truncated`` if it does not end
    in ``.``, ``!`` or ``?``. ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid
    role transitions between adjacent turns, based on each role's first letter.

    The audit string has one letter per edit: K keeps a turn (cost 0), R swaps its role (2),
    D deletes it (3) and I inserts an empty turn (2). Blank and duplicate turns are always deleted,
    and retaining a truncated turn costs 1. Ties go to the audit that sorts first in ASCII order.

    A conversation larger than ``part_bytes`` produces one row per ``part``. Sum the counts and
    concatenate the audits and turns in ascending part order to get the full result. All other
    conversations have a null part.

    Null turn numbers sort first and ties are ordered by role and text, so a repeated row counts as
    a duplicate. Null roles and texts are treated as empty, and null ids form one conversation.
    Text is never truncated. Extra columns are ignored, empty input returns no rows, and ``gaps``
    is null if it overflows a long.
    """
    turns_df = read_turns(
        conversations_df, id_column, turn_column, role_column, text_column
    )
    small_df, large_df = split_by_conversation_size(
        turns_df, _TURN_BYTES_EXPR, part_bytes
    )
    duplicate_expr = (
        "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1"
    )
    flagged_df = small_df.repartition("conversation").withColumn(
        "is_repeat", expr(duplicate_expr)
    )
    unsplit_df = _collect_turns(flagged_df, ["conversation"]).selectExpr(
        "*",
        f"{edit_trails.START} AS enter",
        f"{edit_trails.END} AS leave",
        "bigint(NULL) AS part",
    )
    if large_df is None:
        return _apply_edits(unsplit_df)
    return _apply_edits(unsplit_df).union(
        _apply_edits(_with_boundary_states(_cut(large_df, part_bytes)))
    )


def summarize_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation, combining the counts and audits of any split parts."""
    return aggregate(
        repaired_df,
        ["conv_id"],
        **{name: f"try_sum({name})" for name in COUNT_COLUMNS},
        audit="array_join(sort_array(collect_list(struct(part, audit))).audit, '')",
    )


def _collect_turns(turns_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return one row per group with its sorted ``turns``, their ``shape`` and defect counts."""
    last_byte = substring(rtrim("text", lit(WHITE_SPACE)).cast("binary"), -1, 1).cast(
        "string"
    )
    defect = (
        when(last_byte == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_byte.isin(".", "!", "?"), "truncated")
    )
    role_initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')")
    letter_expr = "CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) END"
    turn_expr = f"struct(turn, role, text, is_repeat, initial, coalesce({letter_expr}, '-') AS letter)"
    grouped_df = aggregate(
        turns_df.withColumns({"fault": defect, "initial": role_initial}),
        group_keys,
        turns=f"sort_array(collect_list({turn_expr}))",
        first_turn="min(turn)",
        last_turn="max(turn)",
        numbers="size(collect_set(turn))",
        **{
            name: f"count_if(fault = '{name}')"
            for name in ("blank", "duplicate", "truncated")
        },
    )
    return grouped_df.selectExpr(
        "*",
        "array_join(turns.letter, '') AS shape",
        "array_join(turns.initial, '') AS initials",
        "size(turns) - 1L - regexp_count(initials, '[sa](?=u)|u(?=a)') AS illegal",
        "if(numbers = 0, 0L, try_subtract(last_turn, first_turn) - (numbers - 1)) AS gaps",
    )


def _apply_edits(parts_df: DataFrame) -> DataFrame:
    def plan_edits(
        shape: str, entry_state: int, exit_state: int
    ) -> tuple[int, str, list]:
        cost, edits = edit_trails.find_min_cost_edits(shape, entry_state)[exit_state]
        return (
            cost,
            edits,
            list(edit_trails.iter_edited_turns(shape, edits, entry_state)),
        )

    planned_df = parts_df.withColumn(
        "plan",
        _apply_per_distinct_row(
            plan_edits, _EDIT_PLAN_SCHEMA, "shape", "enter", "leave"
        ),
    )
    return planned_df.selectExpr(
        "conversation.id AS conv_id",
        "part",
        *COUNT_COLUMNS[:-1],
        "plan.cost",
        "plan.audit",
        """transform(plan.kept, kept -> named_struct(
            'turn', get(turns, kept.place).turn,
            'role', coalesce(kept.role, get(turns, kept.place).role),
            'text', coalesce(get(turns, kept.place).text, ''),
            'edit', kept.edit)) AS turns""",
    )


def _cut(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into parts, flagging duplicates first as they can span parts."""
    dedup_keys = ["conversation", "role", "digest"]
    turns_df = with_row_ids(
        turns_df.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    )
    flagged_df = join_aggregated(
        turns_df,
        aggregate(turns_df, dedup_keys, first="min(struct(turn, row)).row"),
        dedup_keys,
    )
    flagged_df = flagged_df.selectExpr(
        "conversation", *TURN_ORDER, "row", "row <> first AS is_repeat"
    )
    cumulative_df = with_running_total(
        flagged_df, ["conversation"], [*TURN_ORDER, "row"], _TURN_BYTES_EXPR, "through"
    )
    parts_df = cumulative_df.withColumn("part", expr(f"through DIV {part_bytes}"))
    return materialize(
        _collect_turns(parts_df, ["conversation", "part"]), "conversation-parts"
    )


def _with_boundary_states(parts_df: DataFrame) -> DataFrame:
    """Add each part's entry and exit states, and count the defects at its leading boundary."""

    def compute_transition_costs(
        shape: str, is_last: bool
    ) -> list[tuple[int, int, int]]:
        return list(edit_trails.iter_transition_costs(shape, is_last))

    def find_min_cost_paths(costs_by_conversation: pa.Array) -> pa.Array:
        paths = map(edit_trails.cheapest_route, costs_by_conversation.to_pylist())
        return pa.array(list(paths), pa.list_(pa.list_(pa.int32())))

    window_clause = "OVER (PARTITION BY conversation ORDER BY part)"
    num_partitions = int(parts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries_df = parts_df.selectExpr(
        "conversation",
        "part",
        "shape",
        f"lead(part) {window_clause} IS NULL AS is_last",
        f"greatest(try_subtract(first_turn, lag(last_turn) {window_clause}) - 1, 0) AS skipped",
        f"concat(right(lag(initials) {window_clause}, 1), left(initials, 1)) AS neighbours",
    ).repartition(num_partitions, "conversation", "part")
    transition_costs = _apply_per_distinct_row(
        compute_transition_costs, "array<array<int>>", "shape", "is_last"
    )
    grouped_df = aggregate(
        boundaries_df.withColumn("ways", transition_costs),
        ["conversation"],
        cuts="sort_array(collect_list(struct(part, skipped, neighbours, ways)))",
    )
    states_df = (
        grouped_df.withColumn(
            "states",
            arrow_udf(find_min_cost_paths, "array<array<int>>")(col("cuts.ways")),
        )
        .selectExpr("conversation", "inline(arrays_zip(cuts, states))")
        .selectExpr(
            "conversation", "cuts.*", "states[0] AS enter", "states[1] AS leave"
        )
    )
    return parts_df.join(states_df.drop("ways"), ["conversation", "part"]).withColumns(
        {
            "gaps": expr("try_add(gaps, skipped)"),
            "illegal": expr("illegal + if(neighbours NOT IN ('su', 'ua', 'au'), 1, 0)"),
        }
    )


def _apply_per_distinct_row(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``func`` once per distinct combination of ``columns`` in each Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*batch: pa.Array) -> pa.Array:
        row_to_index: dict[tuple, int] = {}
        rows = zip(*(values.to_pylist() for values in batch))
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        return pa.array([func(*row) for row in row_to_index], arrow_type).take(indices)

    return arrow_udf(process_batch, return_type)(*columns)
