"""Quality filtering by tokenizer fertility: flag text that tokenizes unusually for its language.

All-caps text and symbol runs have few characters per token, corrupted text triggers byte fallback,
and menus and repetitive text have low token entropy. Typical values vary by language, script and
length, so each group gets its own bounds, estimated from the quartiles of all its documents.

``compute_text_metrics`` is the expensive step. Persist its result and pass it to
``fit_quality_bounds`` and ``apply_quality_rules``. The bounds are a regular DataFrame that can be
saved, edited and applied to new data.
"""

import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tallymill.llm import fertility, repetition
from tallymill.llm.columns import (
    quoted_col,
    apply_text_udf,
    unique_column_name,
    clean_text_col,
    with_struct_fields,
)
from tallymill.llm.ragged import (
    to_list_array,
    to_struct_array,
    row_sums,
    tokenize_whitespace,
    utf8_bytes,
)
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = f"""{", ".join(f"{name} long" for name in COUNT_COLUMNS)}, script string,
    fertility array<struct<vocabulary: string, n_tokens: long,
        {", ".join(f"{name}: double" for name in fertility.MEASURES)}>>"""

# Histogram bins per unit, used to approximate quartiles.
_NUM_BINS = 500

# Minimum distance from the median to each bound, even for groups with very low variance.
_MIN_TOLERANCE_SQL = """CASE measure WHEN 'chars_per_token' THEN 0.06 * median
    WHEN 'fallback_share' THEN 0.1 WHEN 'token_entropy' THEN 0.3 END"""

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Scripts that public vocabularies cover well. Prose in these scripts never hits the limits below.
_WELL_COVERED_SCRIPTS = ("Latin", "Cyrillic")
_MIN_CHARS_PER_TOKEN = 1.0
_MAX_FALLBACK_SHARE = 0.4


def compute_text_metrics(
    docs: DataFrame,
    vocabulary_files: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add basic counts, the dominant ``script``, and ``fertility`` metrics for each vocabulary.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once). All are 0 for
    null or empty text. Rows are processed independently with no shuffle, and texts are never split
    or truncated. The files default to ``VOCABULARIES`` in the ``TOKENIZER_DIR`` directory.
    """
    files = vocabulary_files or [
        Path(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES
    ]
    encoders = {Path(file).name: fertility.load_encoder(file) for file in files}
    kernel = partial(_compute_batch_metrics, encoders)
    return with_struct_fields(
        docs, apply_text_udf(kernel, _METRICS_SCHEMA, clean_text_col(text_column))
    )


def fit_quality_bounds(
    metrics_df: DataFrame,
    language_column: str | None = "lang",
    num_stddevs: float = 4.0,
    min_documents: int = 30,
) -> DataFrame:
    """Fit ``low`` and ``high`` bounds per ``vocabulary`` and ``measure``, without sampling.

    Bounds are grouped by ``language``, ``script`` and ``length_class``; a null language holds the
    script-wide bounds. A group needs at least ``min_documents`` rows that pass the base rules,
    duplicates included. Bounds lie ``num_stddevs`` standard deviations from the median, estimated
    from the interquartile range, and are widened for small groups, whose quartiles are noisier.
    """
    language, script, length_class = _group_keys(language_column)
    metric_values = metrics_df.filter(~_fails_base_rules()).select(
        explode(array_distinct(array(language, lit(None)))).alias("language"),
        script.alias("script"),
        length_class.alias("length_class"),
        _fertility_metrics().alias("readings"),
    )
    group_cols = ["language", "script", "length_class", "vocabulary", "measure"]
    histogram = aggregate(
        metric_values.selectExpr("*", "inline(readings)"),
        [*group_cols, f"round(value * {_NUM_BINS}) / {_NUM_BINS} AS bin"],
        documents="count(*)",
    )
    partition_sql = f"PARTITION BY {', '.join(group_cols)}"
    running_total_sql = f"sum(documents) OVER ({partition_sql} ORDER BY bin)"
    ranked = histogram.selectExpr(
        "*", f"{running_total_sql} / sum(documents) OVER ({partition_sql}) AS rank"
    )
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    group_stats = aggregate(
        ranked,
        group_cols,
        documents="sum(documents)",
        **{
            name: f"min(bin) FILTER (WHERE rank >= {rank})"
            for name, rank in quartiles.items()
        },
    )
    stddev_sql = f"(upper - lower) / {_IQR_PER_STDDEV} * (1 + 2 / sqrt(documents))"
    tolerance_sql = f"greatest({num_stddevs} * {stddev_sql}, {_MIN_TOLERANCE_SQL})"
    bounds_df = group_stats.filter(f"documents >= {min_documents}").selectExpr(
        *group_cols,
        "documents",
        f"median - {tolerance_sql} AS low",
        f"median + {tolerance_sql} AS high",
    )
    return materialize(bounds_df, "fertility-bands")


def apply_quality_rules(
    metrics_df: DataFrame, bounds_df: DataFrame, language_column: str | None = "lang"
) -> DataFrame:
    """Add ``base_failed``, the rejection ``reasons``, and a ``kept`` flag to each row.

    A text fails the base rules if it has fewer than ten words (including null or empty text) or
    over 20% of its words are in repeated n-grams. Other texts are rejected if they have no letters
    or fall outside their language's inclusive bounds. If the language is null or has no bounds, the
    script-wide bounds apply. If neither exists, only loose fixed thresholds apply.
    """
    language_bounds_col, script_bounds_col = (
        unique_column_name(metrics_df, prefix)
        for prefix in ("language_bands", "script_bands")
    )
    group_bounds = aggregate(
        bounds_df,
        ["language", "script", "length_class"],
        limits="map_from_entries(collect_list((vocabulary || ' ' || measure, (low, high))))",
    )
    joined_df, (language, script, length_class) = metrics_df, _group_keys(
        language_column
    )
    for name, language_key in (
        (language_bounds_col, language),
        (script_bounds_col, lit(None)),
    ):
        group = col(name)
        join_condition = group["language"].eqNullSafe(language_key) & (
            group["script"] == script
        )
        lookup_df = broadcast_if_small(group_bounds.select(struct("*").alias(name)))
        joined_df = joined_df.join(
            lookup_df, join_condition & (group["length_class"] == length_class), "left"
        )

    def metric_key(metric: Column) -> Column:
        return concat_ws(" ", metric["vocabulary"], metric["measure"])

    def is_out_of_bounds(metric: Column) -> Column:
        bounds = try_element_at(
            coalesce(language_bounds_col, script_bounds_col)["limits"],
            metric_key(metric),
        )
        value = metric["value"]
        measure = metric["measure"]
        is_extreme = (
            (measure == "chars_per_token") & (value < _MIN_CHARS_PER_TOKEN)
        ) | ((measure == "fallback_share") & (value > _MAX_FALLBACK_SHARE))
        is_outlier = ~value.between(bounds["low"], bounds["high"])
        return coalesce(is_outlier, is_extreme & script.isin(*_WELL_COVERED_SCRIPTS))

    reasons = (
        when(_fails_base_rules(), array(lit("base rules")))
        .when(script == fertility.NO_SCRIPT, array(lit("no letters")))
        .otherwise(
            transform(F.filter(_fertility_metrics(), is_out_of_bounds), metric_key)
        )
    )
    return (
        joined_df.withColumns({"base_failed": _fails_base_rules(), "reasons": reasons})
        .withColumn("kept", size("reasons") == 0)
        .drop(language_bounds_col, script_bounds_col)
    )


def _fails_base_rules() -> Column:
    num_words = col("n_words")
    return (num_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * num_words
    )


def _group_keys(language_column: str | None) -> tuple[Column, Column, Column]:
    """Return the language, script and length class (log2 bucket of the token count) columns."""
    language = (quoted_col(language_column) if language_column else lit(None)).cast(
        "string"
    )
    return language, col("script"), length(F.bin(col("fertility")[0]["n_tokens"]))


def _fertility_metrics() -> Column:
    struct_exprs = (
        f"named_struct('vocabulary', f.vocabulary, 'measure', '{name}', 'value', f.{name})"
        for name in fertility.MEASURES
    )
    return expr(f"flatten(transform(fertility, f -> array({', '.join(struct_exprs)})))")


def _compute_batch_metrics(
    encoders: dict[str, fertility.Encoder], texts: pa.Array
) -> pa.Array:
    words = tokenize_whitespace(texts)
    num_texts = len(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values.astype(np.int64)[words.ids], words.offsets)

    data, offsets = utf8_bytes(words.distinct)
    char_counts = sum_per_text(pc.utf8_length(words.distinct).to_numpy())
    distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
    vocabulary_metrics = [
        to_struct_array(
            vocabulary=pa.repeat(name, num_texts),
            **fertility.measure_fertility(encoder, words, distinct_words, char_counts),
        )
        for name, encoder in encoders.items()
    ]
    text_major_order = (
        np.arange(num_texts * len(encoders)).reshape(len(encoders), num_texts).T.ravel()
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=char_counts,
        n_symbols=sum_per_text(
            row_sums(np.isin(data, list(_SYMBOLS)).astype(np.int32), offsets)
        ),
        n_dup_lines=repetition.count_duplicate_lines(texts),
        n_repeat_words=repetition.count_repeated_words(words, _WINDOW_WORDS),
        script=fertility.detect_dominant_scripts(words),
        fertility=to_list_array(
            pa.concat_arrays(vocabulary_metrics).take(text_major_order),
            np.arange(num_texts + 1) * len(encoders),
        ),
    )
