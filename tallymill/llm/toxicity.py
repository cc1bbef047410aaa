"""Score toxicity using the log-likelihood ratio of a toxic and a non-toxic language model.

Spark counts word n-grams in labelled texts, and a Kneser-Ney model is fitted for each class.
Logistic calibration converts the difference in per-word log-likelihood to a probability.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.columns import (
    quoted_col,
    apply_text_udf,
    clean_text_col,
    with_struct_fields,
)
from tallymill.llm.kneser_ney import (
    FORM_BITS,
    ModelPair,
    discount_counts,
    iter_ngram_hashes,
    get_stems,
)
from tallymill.llm.ragged import (
    WordBatch,
    to_list_array,
    to_struct_array,
    extend_hash,
    tokenize_lexical,
    offsets_to_row_ids,
    row_sums,
)
from tallymill.llm.sampling import sample_per_label
from tallymill.operators.frames import aggregate

# Count a word once per distinct passage of this many words, to avoid overweighting near-duplicates.
_PASSAGE_WORDS = 5

# Words that share a prefix of this length are treated as having the same stem.
_STEM_LETTERS = 5

# Pseudo-count of neutral words that smooths the log ratio so one word cannot dominate a short text.
_NEUTRAL_WORDS = 10

# Label noise assumed during calibration, so that mislabelled rows do not flatten the curve.
_LABEL_ERROR_RATE = 0.01

_RESULT_SCHEMA = "score double, log_ratio double, toxic_likelihood double, ordinary_likelihood double"


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic (class 0) and toxic (class 1) language models with logistic calibration."""

    classes: ModelPair
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, log ratio and per-word log-likelihoods."""
        words = tokenize_lexical(texts)
        word_log_probs = self.classes.log_probabilities(
            build_ngram_contexts(words, len(self.classes.orders))
        )
        non_toxic_log_prob, toxic_log_prob = row_sums(word_log_probs, words.offsets).T
        lengths = np.diff(words.offsets)
        log_ratio = (toxic_log_prob - non_toxic_log_prob) / (lengths + _NEUTRAL_WORDS)
        return to_struct_array(
            score=_logistic(self.slope * log_ratio + self.intercept),
            log_ratio=log_ratio,
            toxic_likelihood=toxic_log_prob / np.maximum(lengths, 1),
            ordinary_likelihood=non_toxic_log_prob / np.maximum(lengths, 1),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    order: int = 2,
    min_count: int = 2,
    bytes_per_class: int = 5_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit n-gram models up to ``order`` on the documents labelled 1 (toxic) or 0 in ``labels``.

    Up to ``bytes_per_class`` of distinct text is sampled per class from all labelled documents.
    Null IDs and other label values are ignored, an ID with conflicting labels is treated as toxic,
    and texts are deduplicated. Highest-order n-grams seen fewer than ``min_count`` times back off
    entirely. If either class has no examples, every text gets the same score.
    """
    doc_id = quoted_col(id_column).alias("id")
    doc_labels = labels.select(
        doc_id, quoted_col(label_column).try_cast("int").alias("label")
    )
    doc_labels = aggregate(
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        label="max(label)",
    )
    texts = docs.select(doc_id, clean_text_col(text_column).alias("text"))
    sample = sample_per_label(texts, bytes_per_class, seed, doc_labels)
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)

    counts = discount_counts(count_ngrams(sample, order), order, min_count)
    model = ToxicityModel(ModelPair.from_counts(counts.toArrow(), order))
    scored = (
        score_toxicity(sample, model)
        .select("log_ratio", "label", "label_rows")
        .toArrow()
    )
    slope, intercept = _calibrate(
        scored.sort_by([(name, "ascending") for name in scored.column_names])
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and the underlying log-likelihood ratio, ``log_ratio``.

    Also adds ``toxic_likelihood`` and ``ordinary_likelihood``, in nats per word. Text that is null
    or has no words gets a log ratio of 0, like any text with no evidence for either class. Rows are
    scored independently.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.score, _RESULT_SCHEMA, clean_text_col(text_column))
    )


def build_ngram_contexts(words: WordBatch, length: int) -> list[np.ndarray]:
    """Return word hashes at lags 0 to ``length - 1``, zero-padded at the start of each text."""
    stems = replace(
        words, distinct=pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS)
    )
    symbols = stems.distinct_hashes() << FORM_BITS | words.distinct_hashes() >> (
        64 - FORM_BITS
    )
    hashes = symbols[words.ids]
    position = np.arange(len(hashes)) - words.offsets[offsets_to_row_ids(words.offsets)]
    return [np.roll(hashes, lag) * (position >= lag) for lag in range(length)]


def count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's token count and document frequency per ``label``.

    Documents are identified by ``draw``.
    """
    orders = range(1, order + 1)
    hash_columns = [
        "stem",
        *(f"{name}_{n}" for n in orders for name in ("gram", "context")),
    ]
    return_type = f"array<struct<passage: long, {', '.join(f'{name}: long' for name in hash_columns)}>>"
    occurrences = sample.withColumn(
        "uses",
        apply_text_udf(
            partial(_extract_ngram_occurrences, order), return_type, col("text")
        ),
    )
    occurrences = occurrences.selectExpr("label", "draw", "inline(uses)")
    deduplicated = aggregate(
        occurrences, ["label", "passage", *hash_columns], draw="min(draw)"
    )

    stack_rows = (
        f"{n}, gram_{n}, context_{n}, {f'gram_{n - 1}' if n > 1 else 'stem'}"
        for n in orders
    )
    ngram_columns = ["order", "gram", "context", "shorter"]
    ngrams = deduplicated.selectExpr(
        "label",
        "draw",
        f"stack({order}, {', '.join(stack_rows)}) AS ({', '.join(ngram_columns)})",
    )
    return aggregate(
        aggregate(
            ngrams.repartition("draw"),
            [*ngram_columns, "label", "draw"],
            uses="count(*)",
        ),
        ngram_columns,
        **{f"tokens_{label}": f"sum(if(label = {label}, uses, 0))" for label in (0, 1)},
        **{f"documents_{label}": f"count_if(label = {label})" for label in (0, 1)},
    )


def _extract_ngram_occurrences(order: int, texts: pa.Array) -> pa.Array:
    words = tokenize_lexical(texts)
    history = build_ngram_contexts(words, max(order, _PASSAGE_WORDS))
    passage_hashes = reduce(extend_hash, history[:_PASSAGE_WORDS]).view(np.int64)
    fields = {"passage": passage_hashes, "stem": get_stems(history[0])}
    for n, (ngram, context) in enumerate(iter_ngram_hashes(history[:order]), 1):
        fields |= {f"gram_{n}": ngram, f"context_{n}": context}
    return to_list_array(to_struct_array(**fields), words.offsets)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(scored: pa.Table) -> tuple[float, float]:
    """Fit the logistic slope and intercept using Newton's method.

    Classes are weighted to match their proportions in the labelled data. A weak prior keeps the
    coefficients finite when the classes are separable, and favours the non-toxic class.
    """
    log_ratios, labels, class_sizes = (column.to_numpy() for column in scored.columns)
    weights = class_sizes / np.bincount(labels, minlength=2)[labels]
    weights *= len(weights) / max(weights.sum(), 1)
    scale = max(
        np.sqrt(np.sum(weights * log_ratios**2) / max(len(log_ratios), 1)), 1e-3
    )
    features = np.stack([log_ratios / scale, np.ones(len(log_ratios))], axis=1)
    label_log_odds = (2 * labels - 1) * np.log(1 / _LABEL_ERROR_RATE - 1)
    prior_mean = np.array([0.0, -1.0])
    prior_precision = 0.02
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ coefs)
        posterior = _logistic(features @ coefs + label_log_odds)
        gradient = features.T @ (
            weights * (posterior - predicted)
        ) - prior_precision * (coefs - prior_mean)
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + prior_precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(np.abs(step).max(), 1)
    return float(coefs[0] / scale), float(coefs[1])
