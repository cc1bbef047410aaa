"""A pair of interpolated Kneser-Ney models, one per class, with pooled counts for rare n-grams.

Independently fitted models would differ randomly on every rare n-gram, and that noise would
outweigh the few informative ones. Both models therefore start from the pooled counts. An n-gram's
count is split by its observed class proportions only if its document frequency is significantly
higher in one class. Other n-grams inherit the split of the lower-order n-gram they back off to.
A unigram backs off to its stem, which pools the counts of all its forms, and a stem backs off to
an even split.

Tokens are represented by a ``history``: arrays of the current symbol, the previous symbol, and so
on. The upper half of a symbol's bits identifies its stem.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.ragged import extend_hash
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import join_aggregated
from tallymill.session import materialize

DISCOUNT = 0.75
FORM_BITS = 32

# An n-gram is discriminative if a likelihood-ratio test at this chi-square critical value finds its
# relative document frequency in one class to be more than _MIN_RATIO times that in the other.
_CRITICAL_VALUE = 9.0
_MIN_RATIO = 2.0


def iter_ngram_hashes(
    history: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and context hashes of all tokens for each order, starting with unigrams."""
    context_hashes = np.zeros(len(history[0]), np.uint64)
    ngram_hashes = context_hashes
    for order, symbols in enumerate(history):
        ngram_hashes = extend_hash(ngram_hashes, symbols)
        context_hashes = (
            extend_hash(context_hashes, symbols) if order else context_hashes
        )
        yield ngram_hashes.view(np.int64), context_hashes.view(np.int64)


def get_stems(symbols: np.ndarray) -> np.ndarray:
    """Return the stem ID of each symbol."""
    return (symbols >> FORM_BITS).view(np.int64)


def discount_counts(counts_df: DataFrame, max_order: int, min_count: int) -> DataFrame:
    """Add each n-gram's discounted pooled count (``kept``) and context backoff mass (``freed``).

    ``counts_df`` has ``tokens_N`` and ``documents_N`` for each class N per ``gram``, along with its
    ``order``, its ``context`` and the ``shorter`` n-gram or stem it backs off to. Orders below
    ``max_order`` use continuation counts (the number of distinct preceding words). Highest-order
    n-grams seen fewer than ``min_count`` times are pruned, and their full count goes to backoff.
    """
    counts_df = materialize(counts_df, "ngram-counts")
    continuations_df = aggregate(
        counts_df, ["shorter AS gram", "order - 1 AS order"], befores="count(*)"
    )
    is_rare = f"order = {max_order} AND pooled < {min_count}"
    ngrams_df = (
        counts_df.join(continuations_df, ["gram", "order"], "left")
        .selectExpr("*", "coalesce(befores, tokens_0 + tokens_1) AS pooled")
        .selectExpr("*", f"if({is_rare}, 0, pooled - {DISCOUNT}D) AS kept")
    )
    contexts_df = aggregate(ngrams_df, ["context", "order"], freed="sum(pooled - kept)")
    retained_df = ngrams_df.where("kept > 0").drop("befores", "pooled")
    return join_aggregated(retained_df, contexts_df, ["context", "order"], "inner")


@dataclass(frozen=True)
class _NgramOrderTables:
    """Per-class discounted n-gram probabilities and context backoff weights for one order.

    The last row of each table is the default for unseen keys.
    """

    grams: pd.Index
    direct: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray


@dataclass(frozen=True)
class ModelPair:
    """The language models for class 0 and class 1.

    Unigrams back off to a per-stem ``base`` probability, whose last row covers non-discriminative
    stems. Unseen words count as one word for each of the discriminative ``stems``, plus one more.
    """

    orders: tuple[_NgramOrderTables, ...]
    stems: pd.Index
    base: np.ndarray

    @classmethod
    def from_counts(cls, counts: pa.Table, max_order: int) -> "ModelPair":
        """Build both models by splitting ``discount_counts`` output by class and normalising it."""
        orders: list[_NgramOrderTables] = []
        for order in range(1, max_order + 1):
            table = counts.filter(pc.field("order") == order).sort_by("gram")
            ngrams = pd.Index(table["gram"].to_numpy())
            token_counts, doc_counts = (
                np.stack(
                    [table[f"{name}_0"].to_numpy(), table[f"{name}_1"].to_numpy()],
                    axis=1,
                )
                for name in ("tokens", "documents")
            )
            backoff_keys = table["shorter"].to_numpy()
            if orders:
                lifts = lifts[orders[-1].grams.get_indexer(backoff_keys)]
            else:
                stems, stem_lifts = _find_discriminative_stems(
                    backoff_keys, token_counts, doc_counts
                )
                lifts = stem_lifts[stems.get_indexer(backoff_keys)]
                base_probs = stem_lifts / (lifts.sum(axis=0) + stem_lifts.sum(axis=0))
            lifts = np.where(
                _is_discriminative(doc_counts)[:, None],
                _observed_lifts(token_counts),
                lifts,
            )
            orders.append(_normalise_order(ngrams, table, lifts))
        return cls(tuple(orders), stems, base_probs)

    def log_probabilities(self, history: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log probability of each token, with one column per class."""
        probs = self.base.take(self.stems.get_indexer(get_stems(history[0])), axis=0)
        for tables, (ngram_hashes, context_hashes) in zip(
            self.orders, iter_ngram_hashes(history), strict=True
        ):
            probs *= tables.backoff.take(
                tables.contexts.get_indexer(context_hashes), axis=0
            )
            probs += tables.direct.take(tables.grams.get_indexer(ngram_hashes), axis=0)
        return np.log(probs)


def _find_discriminative_stems(
    stems: np.ndarray, token_counts: np.ndarray, doc_counts: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Sum counts by stem and return the discriminative stems and their lifts.

    The lifts end with a neutral row of ones, used for all other stems.
    """
    stem_counts = (
        pd.DataFrame(np.hstack([token_counts, doc_counts])).groupby(stems).sum()
    )
    token_counts, doc_counts = np.hsplit(stem_counts.to_numpy(), 2)
    is_significant = _is_discriminative(doc_counts)
    return stem_counts.index[is_significant], np.vstack(
        [_observed_lifts(token_counts)[is_significant], [1, 1]]
    )


def _class_shares(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0) + 1
    return totals / totals.sum()


def _observed_lifts(token_counts: np.ndarray) -> np.ndarray:
    """Return the ratio of each n-gram's per-class frequency to its pooled frequency."""
    priors = _class_shares(token_counts)
    return (
        (token_counts + priors) / (token_counts.sum(axis=1, keepdims=True) + 1) / priors
    )


def _is_discriminative(doc_counts: np.ndarray) -> np.ndarray:
    observed = doc_counts / doc_counts.sum(axis=1, keepdims=True)
    is_significant = np.zeros(len(doc_counts), bool)
    for label in (0, 1):
        expected = _class_shares(doc_counts)
        expected[label] *= _MIN_RATIO
        expected /= expected.sum()
        statistic = 2 * (
            doc_counts * np.log(np.maximum(observed, 1e-12) / expected)
        ).sum(axis=1)
        is_significant |= (observed[:, label] > expected[label]) & (
            statistic > _CRITICAL_VALUE
        )
    return is_significant


def _normalise_order(
    ngrams: pd.Index, table: pa.Table, lifts: np.ndarray
) -> _NgramOrderTables:
    contexts = table["context"].to_numpy()
    unique_contexts, first_indices, context_ids = np.unique(
        contexts, return_index=True, return_inverse=True
    )
    discounted_counts = table["kept"].to_numpy()[:, None] * lifts
    backoff_mass = table["freed"].to_numpy()[first_indices, None]
    totals = (
        np.stack(
            [np.bincount(context_ids, weights) for weights in discounted_counts.T],
            axis=1,
        )
        + backoff_mass
    )
    return _NgramOrderTables(
        ngrams,
        np.vstack([discounted_counts / totals[context_ids], [0, 0]]).astype(np.float32),
        pd.Index(unique_contexts),
        np.vstack([backoff_mass / totals, [1, 1]]).astype(np.float32),
    )
