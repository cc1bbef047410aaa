"""Remove boilerplate lines shared by many documents, such as menus and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallymill.llm.columns import (
    WHITE_SPACE,
    let,
    row_key,
    unique_column_name,
    clean_text_col,
    with_struct_fields,
)
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_aggregated
from tallymill.session import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept_text``: the text without lines that occur in at least ``min_documents`` documents.

    Also adds ``n_lines`` (the original count) and ``n_dropped``. Lines are split on line feeds and
    compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than ``min_length``
    after trimming are always kept. Null or empty text is one empty line. A line counts once per
    document, and rows with the same id and text count as one document, even if the id is null.

    Counting lines shuffles only hashes. Counts are partially aggregated before the shuffle, and the
    join back is split for skewed keys. Texts are shuffled once, to join with the positions to drop.
    """
    doc_key = row_key(docs, id_column, text_column)
    lines = split(clean_text_col(text_column), "\n")
    line_hashes = materialize(
        docs.select(doc_key.alias("document"), lines.alias("lines"))
        .select("document", posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("line", _lower_ascii(col("line")))
        .selectExpr(
            "document", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
        ),
        "line-hashes",
    )
    frequent_lines = aggregate(
        line_hashes, ["high", "low"], documents="count(DISTINCT document)"
    ).filter(col("documents") >= min_documents)
    key_col = unique_column_name(docs, "document")
    dropped_col = unique_column_name(docs, "dropped")
    positions_df = (
        join_aggregated(line_hashes, frequent_lines, ["high", "low"], "left_semi")
        .groupBy(col("document").alias(key_col))
        .agg(collect_set("position").alias(dropped_col))
    )
    joined_df = docs.withColumn(key_col, doc_key).join(positions_df, key_col, "left")
    dropped_positions = coalesce(dropped_col, array().cast("array<int>"))
    return with_struct_fields(
        joined_df,
        let(lines, lambda doc_lines: _reassemble(doc_lines, dropped_positions)),
    ).drop(key_col, dropped_col)


def _lower_ascii(text: Column) -> Column:
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _reassemble(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return struct(
        array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("kept_text"),
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )
