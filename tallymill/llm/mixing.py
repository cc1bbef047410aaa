"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source's documents are ordered by a seeded hash, concatenated and split into blocks. The blocks
of the mix are apportioned to the sources by the Sainte-Laguë method, which gives each source an
integer block quota per shard. A source fills its quotas by taking consecutive blocks from a seeded
offset, and starts a new epoch once all its blocks have been sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    col,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tallymill.functions.keys import quoted
from tallymill.llm.apportionment import (
    allocate_capped_shares,
    compute_cumulative_quotas,
)
from tallymill.llm.columns import (
    NON_WHITESPACE_PATTERN,
    WHITE_SPACE,
    quoted_col,
    count_below,
    let,
    unique_column_name,
    clean_text_col,
    with_struct_fields,
)
from tallymill.operators.frames import aggregate
from tallymill.session import materialize

# Limits the size of the plan, which holds a quota per source and shard and is broadcast.
MAX_QUOTAS = 2_000_000

_VOTES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are counts of words delimited by ASCII whitespace.

    ``weights`` maps sources to weights, and omitted sources get 0. If it is a sequence, it is
    cycled over the sources in code-point order, with the null source last. The mix has ``budget``
    times the word count of the corpus, and no source is read more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 64
    shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "weights must be given, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError("max_epochs, block_words and shards must be at least 1")

    def weight(self, source: str | None, index: int) -> Fraction:
        """Return the weight of a source, given its index among the sorted sources."""
        if isinstance(self.weights, Mapping):
            return Fraction(self.weights.get(source, 0))
        return Fraction(self.weights[index % len(self.weights)])


def select_blocks(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_texts: bool = True,
) -> DataFrame:
    """Sample blocks for the mix and annotate each row with its selected word spans.

    Adds the row's ``size``, its source's ``source_size`` and ``target``, and the number of words
    ``taken``. ``pieces`` lists the spans from word ``start`` to ``end`` (exclusive), each with its
    source ``block``, ``epoch`` and ``shard``. A source's total is within a few blocks of its target.
    Null is a separate source. Null or empty texts have size 0 and are never sampled. Duplicate rows
    count separately, in arbitrary relative order. Apportionment ties go to the earlier source.

    Offsets are summed within hash ranges, so no source is collected into a single task. With
    ``keep_texts=False``, the text column is dropped and texts are read once instead of twice.
    """
    planned_df, plan_column = _add_source_offsets_and_plan(
        docs, config, source_column, id_column, text_column, keep_texts
    )
    plan = col(plan_column)
    block_words = config.block_words

    def build_block_pieces(block: Column) -> Column:
        start = greatest(block * block_words - plan["start"], lit(0))
        end = least((block + 1) * block_words - plan["start"], plan["size"])
        return transform(
            _block_assignments(plan, block, config),
            lambda assignment: assignment.withField("start", start).withField(
                "end", end
            ),
        )

    last_word = plan["start"] + plan["size"] - 1
    blocks = sequence(
        _block_index(plan["start"], block_words), _block_index(last_word, block_words)
    )
    pieces = flatten(
        transform(F.filter(blocks, lambda _: plan["size"] > 0), build_block_pieces)
    )
    size_columns = (
        plan[name].alias(name) for name in ("size", "source_size", "target")
    )
    return (
        with_struct_fields(planned_df, struct(*size_columns, pieces.alias("pieces")))
        .drop(plan_column)
        .withColumn(
            "taken", expr("aggregate(pieces, 0L, (sum, p) -> sum + p.end - p.start)")
        )
    )


def extract_piece_texts(selected_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Explode the output of ``select_blocks`` to one row per ``piece``, with that span as its text.

    Each word keeps its trailing whitespace. Rows with no selected words are dropped.
    Pieces with the same source, ``block`` and ``epoch`` make up one block and share a shard.
    """

    def slice_piece(words: Column, piece: Column) -> Column:
        piece_words = F.slice(words, piece["start"] + 1, piece["end"] - piece["start"])
        return struct(piece.alias("piece"), array_join(piece_words, "").alias("text"))

    words = regexp_extract_all(
        clean_text_col(text_column), lit(f"{NON_WHITESPACE_PATTERN}[{WHITE_SPACE}]*"), 0
    )
    slices = let(
        words,
        lambda word_array: transform(
            "pieces", lambda piece: slice_piece(word_array, piece)
        ),
    )
    slice_column = unique_column_name(selected_df, "cut")
    return (
        selected_df.withColumn(slice_column, explode(slices))
        .withColumns(
            {
                text_column: col(slice_column)["text"],
                "piece": col(slice_column)["piece"],
            }
        )
        .drop(slice_column, "pieces")
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mix whole documents, emitting a row each time the block holding its middle word is sampled.

    Texts are not split, so a source may miss its target by the length of a document. Rows without
    words are dropped. Sampling otherwise works as in ``select_blocks``.
    """
    planned_df, plan_column = _add_source_offsets_and_plan(
        docs, config, source_column, id_column, text_column
    )
    plan = col(plan_column)
    middle_block = _block_index(
        plan["start"] + shiftright(plan["size"], 1), config.block_words
    )
    assignments = explode(_block_assignments(plan, middle_block, config))
    return (
        planned_df.filter(plan["size"] > 0)
        .withColumn(plan_column, assignments)
        .drop(plan_column)
    )


def assign_document_shards(
    docs: DataFrame,
    shards: int,
    result_column: str = "draw",
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
) -> DataFrame:
    """Add a struct with a ``shard`` and a random sort key, ``lot``, to each row of a finished mix.

    Every row is kept exactly once. Blocks are apportioned as in ``select_blocks`` and each row goes
    to the shard of its middle word, so a shard misses a quota by at most the length of a document.
    Duplicate rows get different sort keys. Rows from a source with no words have a null shard.
    """
    config = MixConfig((1,), shards=shards, seed=seed)
    planned_df, plan_column = _add_source_offsets_and_plan(
        docs, config, source_column, id_column, text_column
    )
    plan = col(plan_column)
    middle_block = _block_index(
        plan["start"] + shiftright(plan["size"], 1), config.block_words
    )
    shard = get(_block_assignments(plan, middle_block, config), 0)["shard"]
    sort_key = xxhash64(lit(seed), quoted_col(id_column), plan["start"])
    assignment = struct(shard.alias("shard"), sort_key.alias("lot"))
    return planned_df.withColumn(result_column, assignment).drop(plan_column)


def _block_index(word_offset: Column, block_words: int) -> Column:
    return call_function("div", word_offset, lit(block_words))


def _block_assignments(plan: Column, block: Column, config: MixConfig) -> Column:
    """Return a (``shard``, ``epoch``, ``block``) struct for each time a source block is sampled."""
    first_position = pmod(block - plan["first_block"], plan["blocks"])
    positions = transform(
        sequence(lit(0), lit(config.max_epochs - 1)),
        lambda epoch: first_position + epoch * plan["blocks"],
    )
    return transform(
        F.filter(positions, lambda position: position < element_at(plan["quotas"], -1)),
        lambda position, epoch: struct(
            count_below(plan["quotas"], position + 1, config.shards).alias("shard"),
            epoch.alias("epoch"),
            block.alias("block"),
        ),
    )


def _add_source_offsets_and_plan(
    docs: DataFrame,
    config: MixConfig,
    source_column: str,
    id_column: str,
    text_column: str,
    keep_texts: bool = True,
) -> tuple[DataFrame, str]:
    """Add a temporary struct column with each row's ``size``, ``start`` offset and source plan."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = clean_text_col(text_column)
    output_columns = docs.columns if keep_texts else docs.drop(text_column).columns
    passthrough_columns = {
        f"carried_{index}": name for index, name in enumerate(output_columns)
    }
    sized_df = docs.select(
        *(quoted_col(name).alias(alias) for alias, name in passthrough_columns.items()),
        struct(quoted_col(source_column).cast("string").alias("name")).alias("source"),
        xxhash64(lit(config.seed), quoted_col(id_column), text).alias("lot"),
        regexp_count(text, lit(NON_WHITESPACE_PATTERN)).cast("long").alias("size"),
    ).withColumn("stretch", shiftright("lot", 64 - (8 * num_partitions).bit_length()))
    if not keep_texts:
        sized_df = materialize(sized_df, "sizes")

    range_totals = materialize(
        aggregate(sized_df, ["source", "stretch"], words="sum(size)"), "stretches"
    )
    range_offsets = range_totals.selectExpr(
        "source",
        "stretch",
        "sum(words) OVER (PARTITION BY source ORDER BY stretch) - words AS earlier",
    )
    running_total_sql = "sum(size) OVER (PARTITION BY source, stretch ORDER BY lot ROWS UNBOUNDED PRECEDING)"
    plan_column = unique_column_name(docs, "mix")
    planned_df = (
        sized_df.withColumn("through", expr(running_total_sql))
        .join(range_offsets, ["source", "stretch"])
        .join(broadcast(_build_source_plan(range_totals, config)), "source")
        .selectExpr(
            *(
                f"{alias} AS {quoted(name)}"
                for alias, name in passthrough_columns.items()
            ),
            "struct(size, earlier + through - size AS start, source_size, target, blocks,"
            f" first_block, quotas) AS {plan_column}",
        )
    )
    return planned_df, plan_column


def _build_source_plan(range_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, block count, starting block and cumulative quotas."""
    max_sources = MAX_QUOTAS // config.shards
    totals = aggregate(range_totals, ["source.name AS name"], words="sum(words)").take(
        max_sources + 1
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"{config.shards} shards allow {max_sources} sources; group the sources first"
        )
    totals.sort(key=lambda source: (source.name is None, source.name))

    sizes = [source.words for source in totals]
    weights = [config.weight(source.name, index) for index, source in enumerate(totals)]
    if totals and not any(weights):
        raise ValueError(
            f"the recipe gives no weight to any source, such as {totals[0].name!r}"
        )
    word_caps = [config.max_epochs * size for size in sizes]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(sizes), weights, word_caps
    )
    block_counts = [-(-size // config.block_words) for size in sizes]
    epochs = (target / max(size, 1) for target, size in zip(targets, sizes))
    votes = [
        round(num_epochs * count * _VOTES_PER_BLOCK)
        for num_epochs, count in zip(epochs, block_counts)
    ]
    block_caps = [config.max_epochs * count for count in block_counts]
    quotas = compute_cumulative_quotas(
        votes, round(sum(votes) / _VOTES_PER_BLOCK), block_caps, config.shards
    )
    plan = pa.table(
        {
            "name": pa.array([source.name for source in totals], pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "blocks": pa.array([max(count, 1) for count in block_counts], pa.int64()),
            "quotas": pa.array(quotas, pa.list_(pa.int64())),
        }
    )
    return range_totals.sparkSession.createDataFrame(plan).selectExpr(
        "struct(name) AS source",
        "*",
        f"pmod(xxhash64({config.seed}, name), blocks) AS first_block",
    )
