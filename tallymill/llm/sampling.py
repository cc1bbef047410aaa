"""Build training samples whose size is bounded regardless of corpus size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, expr, lit

from tallymill.operators.frames import aggregate
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize

_NUM_FOLDS = 5

# Sample long texts in chunks so that a single text cannot exhaust its label's byte budget.
_CHUNKS_PER_BYTE_BUDGET = 32


def is_held_out(ids: Column) -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null id are always held out."""
    return coalesce(
        crc32(ids.cast("string").cast("binary")) % _NUM_FOLDS == 0, lit(True)
    )


def sample_per_label(
    texts: DataFrame, max_bytes: int, seed: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``max_bytes`` of distinct ``text`` per ``label``, lowest hashes first.

    Sampling runs on deduplicated hashes and the texts are joined back afterwards, so duplicates do
    not affect the result. Labels come from a column of ``texts``, or from ``labels`` joined on
    ``id``. Adds ``draw``, the hash identifying the text, and ``label_rows``, the label's distinct
    row count before sampling. Rows with a null label or with null or empty text are excluded.
    """
    key_col = "label" if labels is None else "id"
    chunk_size = max(max_bytes // _CHUNKS_PER_BYTE_BUDGET, 1)
    split_sql = f"regexp_extract_all(text, '(?s).{{1,{chunk_size}}}+', 0)"
    chunks = (
        texts.filter(f"{key_col} IS NOT NULL AND text <> ''")
        .selectExpr(
            key_col,
            f"explode(if(octet_length(text) > {chunk_size}, {split_sql}, array(text))) AS text",
        )
        .withColumn("draw", expr(f"shiftrightunsigned(xxhash64({seed}, text), 1)"))
    )
    sizes = chunks.selectExpr(key_col, "draw", "octet_length(text) AS bytes")
    sizes = sizes if labels is None else sizes.join(labels, "id")
    distinct_hashes = materialize(
        sizes.select("label", "draw", "bytes").distinct(), "distinct-texts"
    )
    label_totals = aggregate(
        distinct_hashes, ["label"], label_rows="count(*)", label_bytes="sum(bytes)"
    )

    # Prefilter to about twice the byte budget to bound the row count in each window partition.
    sampled_hashes = materialize(
        distinct_hashes.join(
            broadcast_if_small(materialize(label_totals, "label-totals")), "label"
        )
        .filter(f"draw / pow(2, 63) < 2 * {max_bytes}L / label_bytes")
        .withColumn("used", expr("sum(bytes) OVER (PARTITION BY label ORDER BY draw)"))
        .filter(f"used <= {max_bytes}"),
        "chosen-texts",
    )
    sampled_texts = chunks.join(
        broadcast_if_small(sampled_hashes), "draw", "left_semi"
    ).select("draw", "text")
    sample = (
        sampled_texts.distinct()
        .join(sampled_hashes, "draw")
        .select("label", "text", "draw", "label_rows")
    )
    return materialize(sample, "training-sample")
