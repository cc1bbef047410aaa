"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch per text. Texts with identical shingle sets become one node.
2. Bucket nodes by LSH band, and compare each with the first node of its buckets: first by the
   sketches' Jaccard estimate, then exactly on the full sets.
3. This resolves buckets of two, and buckets whose nodes all end up connected. The rest may contain
   matches that do not involve their first node. Enumerating their pairs would be quadratic, so they
   are searched by prefix filtering on their rarest shingles, which has no false negatives.
4. In dense groups, such as texts from one template, even the rarest shingles are common. These
   nodes get extra sketches with more and wider bands, on which dissimilar texts rarely collide. The
   two searches alternate at increasing cost, and a node is done once either yields few candidates.
5. Compute the connected components of the matching pairs.

Buckets are never capped or collected into one task: a large one is aggregated and joined back.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    row_number,
    sqrt,
    xxhash64,
)

from tallymill.llm import hyperminhash
from tallymill.llm.columns import (
    quoted_col,
    apply_text_udf,
    row_key,
    unique_column_name,
    clean_text_col,
)
from tallymill.llm.crowds import find_key_collisions, with_component
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_aggregated
from tallymill.session import materialize, materialize_and_count

# Skip exact verification if the estimate is over this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6

# Broadcast up to this many 8-byte keys to filter the corpus. Larger key sets use a shuffle join.
_MAX_BROADCAST_KEYS = 1_000_000

# A node's pairs are generated once its candidate count is within one of these limits: per prefix
# shingle (growing by the same factor each iteration), or per wider band.
_CANDIDATES_PER_SHINGLE = 8
_CANDIDATES_PER_BAND = 0.125

_PROBES_PER_NODE = 4


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the Jaccard similarity of two shingle sets must be at least ``threshold``.

    ``miss_probability`` is the accepted false-negative rate: the chance that a pair exactly at the
    threshold shares no band. It falls steeply for more similar pairs. The wider bands used for
    dense groups increase it by at most a ninth.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null or empty texts have no shingles and match nothing. The row with the
    smallest ID (nulls last) is kept and gives the group its ID. Ties are broken by the hash of the
    text. Rows with the same ID and text get the same result.
    """
    groups = _cluster_documents(docs, similarity, id_column, text_column)
    return groups.selectExpr(
        "document.id AS doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated, with a hash of the other columns as tiebreaker.
    """
    key_column = unique_column_name(docs, "document")
    rank_column = unique_column_name(docs, "copy")
    representatives = _cluster_documents(
        docs, similarity, id_column, text_column
    ).filter("kept")
    tiebreakers = (
        quoted_col(name).cast("string") for name in docs.columns if name != text_column
    )
    return (
        docs.withColumn(key_column, row_key(docs, id_column, text_column))
        .withColumn(
            rank_column,
            row_number().over(
                Window.partitionBy(key_column).orderBy(xxhash64(*tiebreakers))
            ),
        )
        .filter(col(rank_column) == 1)
        .join(
            representatives.select(col("document").alias(key_column)),
            key_column,
            "left_semi",
        )
        .drop(key_column, rank_column)
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        row_key(docs, id_column, text_column).alias("document"),
        clean_text_col(text_column).alias("text"),
    )
    sketches = _compute_sketches(texts, similarity)
    non_empty_df = sketches.filter("n_shingles > 0")
    members = _find_shared_buckets(non_empty_df)
    components = _cluster_candidates(
        members, _load_candidates(members, sketches, texts), similarity
    )

    first_doc_sql = "min(struct(document.id IS NULL AS unnamed, document))"
    shingle_sets = aggregate(
        non_empty_df, ["digest"], node="min(node)", first=first_doc_sql
    )
    shingle_sets = materialize(with_component(shingle_sets, components), "shingle-sets")
    representatives = aggregate(
        shingle_sets, ["component"], keeper="min(first).document"
    )
    shingle_sets = join_aggregated(shingle_sets, representatives, ["component"]).select(
        "digest", "keeper"
    )
    empty_text_df = sketches.filter("n_shingles = 0").withColumn(
        "keeper", col("document")
    )
    return union_by_name(
        [non_empty_df.join(shingle_sets, "digest"), empty_text_df]
    ).selectExpr(
        "document",
        "n_shingles",
        "keeper.id AS component_id",
        "document = keeper AS kept",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    band_rows = hyperminhash.rows_per_band(
        similarity.threshold, similarity.miss_probability
    )
    kernel = partial(hyperminhash.sketch, similarity.shingle_words, band_rows)
    sketched_df = texts.withColumn(
        "sketch", apply_text_udf(kernel, hyperminhash.SKETCH_SCHEMA, col("text"))
    )
    return materialize(
        sketched_df.selectExpr(
            "document", "monotonically_increasing_id() AS node", "sketch.*"
        ),
        "sketches",
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-node LSH buckets, with each bucket's ``hub`` and node count."""
    distinct_sketches = aggregate(
        sketches, ["digest"], node="min(node)", bands="any_value(bands)"
    )
    entries = distinct_sketches.selectExpr("node", "explode(bands) AS bucket")
    shared_buckets = aggregate(
        entries, ["bucket"], hub="min(node)", nodes="count(*)"
    ).filter("nodes > 1")
    return materialize(
        join_aggregated(entries, shared_buckets, ["bucket"], "inner"), "buckets"
    )


def _load_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Load the sketch and text of each node in a shared bucket. Other texts are not read again."""
    candidates, count = materialize_and_count(
        sketches.join(members.select("node").distinct(), "node").drop(
            "bands", "digest"
        ),
        "suspect-sketches",
        "true",
    )
    if count <= _MAX_BROADCAST_KEYS:
        candidate_keys = broadcast(candidates.selectExpr("document.text AS wanted"))
        texts = texts.join(candidate_keys, expr("document.text = wanted"), "left_semi")
    return materialize(
        texts.dropDuplicates(["document"]).join(candidates, "document"), "suspects"
    )


def _cluster_candidates(
    members: DataFrame, suspects: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller ID."""
    verify_pairs = _PairVerifier(suspects, similarity).links_among
    links, _ = verify_pairs(
        members.filter("node <> hub").selectExpr("node", "hub AS other")
    )
    initial_components = aggregate(links, ["node"], component="min(other)")

    large_buckets = with_component(members.filter("nodes > 2"), initial_components)
    mixed_buckets = aggregate(
        large_buckets, ["bucket"], mixed="min(component) < max(component)"
    ).filter("mixed")
    unresolved_nodes = (
        join_aggregated(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    shingle_sets = _build_shingle_sets(
        suspects.join(unresolved_nodes, "node"), similarity
    )
    prefixes, count = _select_prefix_shingles(shingle_sets, similarity)
    if not count:
        return _compute_components(links)

    # A shingle's hub is its most representative node, so hub pairs connect most of a large cluster.
    hub_candidates = prefixes.filter(f"node <> hub.node AND {_size_filter_sql('hub')}")
    hub_links, _ = verify_pairs(
        _filter_cross_component_pairs(
            hub_candidates.selectExpr("node", "hub.node AS other").distinct(),
            initial_components,
        )
    )
    prefixes = prefixes.selectExpr("shingle AS key", "node", "size", "reach")
    return _merge_candidate_components(
        prefixes,
        shingle_sets,
        _compute_components(union_by_name([links, hub_links])),
        verify_pairs,
        similarity,
    )


def _merge_candidate_components(
    prefixes: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    verify_pairs: Callable[[DataFrame], tuple[DataFrame, int]],
    similarity: Similarity,
) -> DataFrame:
    """Merge components, alternating prefix and wider-band searches until all nodes are resolved."""

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        links, count = verify_pairs(pairs)
        existing_links = components.selectExpr("node", "component AS other")
        return (
            _compute_components(union_by_name([existing_links, links]))
            if count
            else components
        )

    for iteration in itertools.count(1):
        shingle_collisions = find_key_collisions(
            prefixes, components, f"{_CANDIDATES_PER_SHINGLE**iteration}D * count(*)"
        )
        if shingle_collisions is None:
            return components
        components = verify_and_merge(shingle_collisions.pairs())
        if shingle_collisions.crowded is None:
            return components

        buckets, num_bands = _build_wider_buckets(
            shingle_sets.join(shingle_collisions.crowded, "node"), similarity, iteration
        )
        band_collisions = find_key_collisions(
            buckets, components, str(_CANDIDATES_PER_BAND * num_bands)
        )
        if band_collisions is None:
            return components
        if band_collisions.crowded is None:
            return verify_and_merge(band_collisions.pairs())
        components = verify_and_merge(
            band_collisions.pairs().union(
                band_collisions.probes(_PROBES_PER_NODE**iteration)
            )
        )
        prefixes = prefixes.join(band_collisions.crowded, "node", "left_semi")


def _build_wider_buckets(
    shingle_sets: DataFrame, similarity: Similarity, turn: int
) -> tuple[DataFrame, int]:
    """Return a bucket entry per node and band for iteration ``turn``, and the number of bands.

    ``size`` and ``reach`` are 0, so every pair of entries passes the size filter.
    """
    threshold = similarity.threshold
    miss_probability = similarity.miss_probability
    band_rows = min(
        (turn + 1) * hyperminhash.rows_per_band(threshold, miss_probability),
        hyperminhash.NUM_BUCKETS,
    )
    num_sketches = hyperminhash.sketches_needed(
        threshold, band_rows, miss_probability / 10**turn
    )
    num_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sketch_ids = expr(f"explode(sequence(1, {num_sketches}))")
    seeded_df = shingle_sets.repartition(num_partitions, "node").withColumn(
        "sketch", sketch_ids
    )
    band_keys_udf = arrow_udf(
        lambda *batch: hyperminhash.extra_band_keys(band_rows, *batch), "array<long>"
    )
    keys = explode(
        band_keys_udf.asNondeterministic()("shingles", xxhash64("sketch", lit(turn)))
    )
    buckets = materialize(seeded_df.select("node", keys.alias("key")), "wider-buckets")
    entries = buckets.selectExpr("*", "0 AS size", "0 AS reach")
    return entries, num_sketches * (hyperminhash.NUM_BUCKETS // band_rows)


class _PairVerifier:
    """Verifies candidate pairs, comparing each pair at most once."""

    def __init__(self, suspects: DataFrame, similarity: Similarity) -> None:
        self.suspects = suspects
        self.similarity = similarity
        self.tried: list[DataFrame] = []

    def links_among(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        pairs = pairs.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        pairs = pairs.distinct()
        if self.tried:
            pairs = pairs.join(
                union_by_name(self.tried), ["node", "other"], "left_anti"
            )
        pairs, count = materialize_and_count(pairs, "pairs", "true")
        self.tried.append(pairs)
        return _confirm(self.suspects, self.similarity, pairs) if count else (pairs, 0)


def _confirm(
    suspects: DataFrame, similarity: Similarity, pairs: DataFrame
) -> tuple[DataFrame, int]:
    """Return the (``node``, ``other``) pairs that meet the Jaccard threshold, and their count."""

    def join_both_sides(df: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
        for side in ("node", "other"):
            side_df = suspects.selectExpr(
                f"node AS {side}", *(f"{c} AS {side}_{c}" for c in columns)
            )
            df = df.join(side_df, side)
        return df, [f"{side}_{name}" for side in ("node", "other") for name in columns]

    threshold = similarity.threshold
    sketch_pairs, pair_columns = join_both_sides(pairs, "registers", "n_shingles")
    estimate = arrow_udf(hyperminhash.estimate, "jaccard double, buckets long")(
        *pair_columns
    )
    std_error = sqrt(threshold * (1 - threshold) / estimate["buckets"])
    likely_pairs = sketch_pairs.filter(
        estimate["jaccard"] + _ESTIMATE_MARGIN * std_error >= threshold
    )

    text_pairs, pair_columns = join_both_sides(
        likely_pairs.select("node", "other"), "text"
    )
    links = text_pairs.filter(
        _meets_jaccard_threshold(
            similarity.shingle_words, similarity.ratio, *pair_columns
        )
    )
    return materialize_and_count(links.select("node", "other"), "links", "true")


def _meets_jaccard_threshold(
    shingle_words: int, threshold: Fraction, left_column: str, right_column: str
) -> Column:
    """Check exact Jaccard similarity, using the shingles themselves rather than their hashes."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    def verify_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        matches = []
        for left, right in zip(left_texts, right_texts):
            left = extract_shingles(left.as_py())
            right = extract_shingles(right.as_py())
            overlap = len(left & right)
            matches.append(overlap >= threshold * (len(left) + len(right) - overlap))
        return pa.array(matches, pa.bool_())

    binary_columns = (col(name).cast("binary") for name in (left_column, right_column))
    return arrow_udf(verify_batch, "boolean")(*binary_columns)


def _build_shingle_sets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    kernel = partial(hyperminhash.shingle_lists, similarity.shingle_words)
    shingle_sets = nodes.withColumn(
        "shingles", apply_text_udf(kernel, "array<long>", col("text"))
    )
    return materialize(
        shingle_sets.selectExpr("node", "n_shingles AS size", "shingles"), "shingles"
    )


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: Similarity
) -> tuple[DataFrame, int]:
    """Select each node's shingles that could be the rarest one it shares with a matching node.

    If a shingle is the rarest that two sets share, their intersection can only contain it and more
    frequent shingles. This bounds the other set's size by the node's ``reach`` at that shingle, as
    in the prefix and positional filters of Xiao et al. (2008). Texts that only share a passage are
    pruned.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    postings = shingle_sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = aggregate(postings, ["shingle"], holders="count(*)").filter(
        "holders > 1"
    )
    frequency_rank_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
    )
    prefixes = materialize(
        join_aggregated(postings, shared_shingles, ["shingle"], "inner")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"{frequency_rank_sql} * {numerator + denominator}L DIV {numerator} - size AS reach",
        )
        .filter(f"reach * {denominator} >= size * {numerator}"),
        "prefixes",
    )
    shingle_stats = aggregate(
        prefixes,
        ["shingle"],
        best="struct(min(size) AS size, max(reach) AS reach)",
        hub="max(struct(reach / size AS slack, node, size, reach))",
        nodes="count(*)",
    ).filter("nodes > 1")
    viable_prefixes = join_aggregated(
        prefixes, shingle_stats, ["shingle"], "inner"
    ).filter(_size_filter_sql("best"))
    return materialize_and_count(
        viable_prefixes.drop("best", "nodes"), "viable-prefixes", "true"
    )


def _size_filter_sql(other_column: str) -> str:
    return f"size <= {other_column}.reach AND {other_column}.size <= reach"


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    other_components = components.selectExpr("node AS other", "component AS home")
    labelled_pairs = join_aggregated(
        with_component(pairs, components), other_components, ["other"]
    )
    return labelled_pairs.filter("component <> coalesce(home, other)").select(
        "node", "other"
    )


def _compute_components(links: DataFrame) -> DataFrame:
    edges = links.withColumn("source_relation", lit(0))
    return connected_components(edges).select("node", "component")
