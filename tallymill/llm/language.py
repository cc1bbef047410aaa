"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams and lexicon membership. Learned
transition scores resolve ambiguous words from context, and the forward-backward algorithm computes
per-word marginal probabilities. A text may switch language any number of times.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.llm import chains
from tallymill.llm.columns import (
    quoted_col,
    apply_text_udf,
    unique_column_name,
    clean_text_col,
    with_struct_fields,
)
from tallymill.llm.ragged import (
    WordBatch,
    to_list_array,
    to_struct_array,
    code_points,
    extend_hash,
    tokenize_lexical,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
    concat_ranges,
)
from tallymill.llm.sampling import sample_per_label

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, lang_runs array<struct<lang: string, start: long, end: long>>"
_NUM_HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_MIN_COUNT = 3

# Maximum per-word score gap between languages, in nats. Keeps path weights from underflowing.
_MAX_EVIDENCE = 30

# Decoding block size in cells (words x languages). Feature weights are summed in smaller chunks.
_BLOCK_CELLS = 2_000_000
_SUMMED_CELLS = 200_000

_CHAIN_WORDS = 32
_BATCH_SIZE = 96
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: per-language word-hash lexicons, feature weights and transition scores."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.Array:
        """Predict each text's dominant language, its expected word share and the language runs."""
        label_names = pa.array([*self.languages, UNDETERMINED])
        words = tokenize_lexical(texts, digits=False)
        lengths = np.diff(words.offsets)
        labels, expected_counts = self._decode(words)
        shares = expected_counts / np.maximum(lengths, 1)[:, None]

        text_ids = offsets_to_row_ids(words.offsets)
        run_starts = np.flatnonzero(
            np.diff(text_ids * len(label_names) + labels, prepend=-1)
        )
        text_starts = words.offsets[text_ids[run_starts]]
        runs = to_struct_array(
            lang=label_names.take(labels[run_starts]),
            start=run_starts - text_starts,
            end=np.append(run_starts, len(labels))[1:] - text_starts,
        )
        return to_struct_array(
            lang_pred=label_names.take(
                np.where(lengths > 0, shares.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(shares.max(axis=1), 1.0),
            lang_runs=to_list_array(runs, np.searchsorted(run_starts, words.offsets)),
        )

    def features(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature IDs of the distinct words and the per-word offsets."""
        chars, offsets = code_points(words.distinct)
        char_word_ids = offsets_to_row_ids(offsets)
        positions = np.arange(len(chars)) - offsets[char_word_ids]
        remaining = np.diff(offsets)[char_word_ids] - positions

        word_ids, feature_ids = [], []
        ngram_hashes = np.zeros(len(chars), np.uint64)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = extend_hash(ngram_hashes, np.roll(chars, 1 - length))
            is_ngram = (remaining >= length) & (length <= _MAX_NGRAM_LENGTH)
            for kind, mask in enumerate(
                [
                    is_ngram,
                    (remaining >= length) & (positions == 0),
                    remaining == length,
                ]
            ):
                word_ids.append(char_word_ids[mask])
                feature_ids.append(
                    (
                        extend_hash(ngram_hashes[mask], kind) % _NUM_HASHED_FEATURES
                    ).astype(np.int32)
                )
        hashes, (lexicon_hashes, language_ids) = words.distinct_hashes(), self._listed
        match_starts = lexicon_hashes.searchsorted(hashes)
        match_counts = lexicon_hashes.searchsorted(hashes, side="right") - match_starts
        word_ids.append(np.repeat(np.arange(len(hashes)), match_counts))
        feature_ids.append(
            _NUM_HASHED_FEATURES
            + language_ids[concat_ranges(match_starts, match_counts)]
        )

        word_ids = np.concatenate(word_ids)
        features_by_word = np.concatenate(feature_ids)[
            np.argsort(word_ids, kind="stable")
        ]
        return features_by_word, lengths_to_offsets(
            np.bincount(word_ids, minlength=len(hashes))
        )

    def potentials(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each word's emission potential per language, scaled so the largest is 1."""
        scores = np.zeros((len(offsets) - 1, len(self.languages)))
        chunk_size = _SUMMED_CELLS // len(self.languages) + 1
        for start in range(0, len(feature_ids), chunk_size):
            weights = self.weights.take(feature_ids[start : start + chunk_size], axis=0)
            word_start, word_end = offsets.searchsorted(
                [start + 1, start + len(weights)]
            ) - [1, 0]
            chunk_offsets = (offsets[word_start : word_end + 1] - start).clip(
                0, len(weights)
            )
            scores[word_start:word_end] += row_sums(weights, chunk_offsets)
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_EVIDENCE)
        )

    @cached_property
    def _listed(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted word hashes of all lexicons, and the language ID of each entry."""
        hashes = np.concatenate(self.lexicons)
        language_ids = offsets_to_row_ids(
            lengths_to_offsets(list(map(len, self.lexicons)))
        ).astype(np.int32)
        order = np.argsort(hashes, kind="stable")
        return hashes[order], language_ids[order]

    def _decode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's most likely language and expected word counts by text and language."""

        def compute_block_potentials(start: int, end: int) -> np.ndarray:
            is_used = np.bincount(words.ids[start:end]) > 0
            ids = (is_used.cumsum() - 1)[words.ids[start:end]]
            block_words = WordBatch(
                words.distinct.take(np.flatnonzero(is_used)),
                ids,
                lengths_to_offsets([len(ids)]),
            )
            return self.potentials(*self.features(block_words))[ids]

        labels = np.zeros(len(words.ids), np.int32)
        expected_counts = np.zeros(
            (len(words.offsets) - 1, max(len(self.languages), 1))
        )
        if self.languages:
            transitions = np.exp(self.transitions)
            block_size = _BLOCK_CELLS // max(len(self.languages), 4) + 1
            blocks = chains.iter_block_marginals(
                compute_block_potentials, words.offsets, transitions, block_size
            )
            for start, marginals in blocks:
                labels[start : start + len(marginals)] = marginals.argmax(axis=1)
                expected_counts += row_sums(
                    marginals, (words.offsets - start).clip(0, len(marginals))
                )
        return labels, expected_counts


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    bytes_per_language: int = 400_000,
    steps_per_language: int = 25,
    seed: int = 0,
) -> LanguageModel:
    """Train the CRF on a sample of at most ``bytes_per_language`` of each language's text.

    Labels are per document, so code-switched training sequences are generated by splicing runs of
    words from different documents. Rows with no language or no letters are ignored, and texts are
    deduplicated. With no usable rows, the model has no languages. The number of languages is not
    limited, but each adds half a megabyte to the model and training time grows quadratically.
    """
    labelled_df = docs.select(
        quoted_col(language_column).cast("string").alias("label"),
        clean_text_col(text_column).alias("text"),
    ).filter(col("label") != UNDETERMINED)
    sample = sample_per_label(labelled_df, bytes_per_language, seed).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    words = tokenize_lexical(
        sample["text"].combine_chunks().cast(pa.string()), digits=False
    )
    lengths = np.diff(words.offsets)
    languages, labels = np.unique(
        sample["label"].to_numpy()[lengths > 0], return_inverse=True
    )
    labels = np.repeat(labels, lengths[lengths > 0])

    hashes = words.distinct_hashes()
    num_languages = len(languages)
    word_counts = (
        np.bincount(words.ids[labels == label], minlength=len(hashes))
        for label in range(num_languages)
    )
    model = LanguageModel(
        languages=tuple(languages),
        lexicons=tuple(hashes[counts >= _LEXICON_MIN_COUNT] for counts in word_counts),
        weights=np.zeros(
            (_NUM_HASHED_FEATURES + num_languages, num_languages), np.float32
        ),
        transitions=np.zeros((num_languages, num_languages)),
    )
    if num_languages > 1:
        _train(
            model,
            words,
            labels,
            steps_per_language * num_languages,
            np.random.default_rng(seed),
        )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` and ``lang_runs`` columns.

    ``lang_pred`` is the dominant language and ``score`` is its expected share of the words.
    ``lang_runs`` lists single-language spans, from word ``start`` to word ``end`` (exclusive).
    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties go to the first language by name. Rows are labelled independently. Long
    texts are decoded exactly, in blocks, so memory does not grow with the number of languages.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.label, _RESULT_SCHEMA, clean_text_col(text_column))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: tuple[str, ...] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    prediction_column = unique_column_name(docs, "language")
    prediction = col(prediction_column)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = is_allowed & (prediction["score"] >= min_score)
    return (
        docs.withColumn(
            prediction_column,
            apply_text_udf(model.label, _RESULT_SCHEMA, clean_text_col(text_column)),
        )
        .filter(is_accepted if model.languages else F.size(prediction["lang_runs"]) > 0)
        .drop(prediction_column)
    )


def _train(
    model: LanguageModel,
    words: WordBatch,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximize the conditional log-likelihood of spliced sequences with AdaGrad, in place."""
    all_features, all_offsets = model.features(words)
    num_languages = len(model.languages)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(steps):
        batch = _sample_spliced_sequences(len(labels), rng)
        (word_ids, word_inverse), targets = (
            np.unique(words.ids[batch], return_inverse=True),
            labels[batch],
        )
        feature_counts = all_offsets[word_ids + 1] - all_offsets[word_ids]
        feature_ids = all_features[concat_ranges(all_offsets[word_ids], feature_counts)]
        potentials = model.potentials(feature_ids, lengths_to_offsets(feature_counts))[
            word_inverse
        ]
        marginals, expected_transitions = chains.expected_counts(
            potentials.swapaxes(1, 2), np.exp(model.transitions)
        )

        residuals = np.zeros((len(word_ids), num_languages))
        np.add.at(
            residuals,
            word_inverse,
            np.eye(num_languages)[targets] - marginals.swapaxes(1, 2),
        )
        active_features, feature_inverse = np.unique(feature_ids, return_inverse=True)
        grad = np.stack(
            [
                np.bincount(feature_inverse, np.repeat(residual, feature_counts))
                for residual in residuals.T
            ],
            axis=1,
        )
        grad -= _WEIGHT_DECAY * model.weights[active_features]
        weight_grad_sq[active_features] += grad**2
        model.weights[active_features] += (
            _LEARNING_RATE * grad / np.sqrt(weight_grad_sq[active_features])
        )

        observed_transitions = np.bincount(
            (targets[:-1] * num_languages + targets[1:]).ravel(),
            minlength=num_languages**2,
        )
        grad = (
            observed_transitions.reshape(num_languages, num_languages)
            - expected_transitions
        )
        transition_grad_sq += grad**2
        model.transitions[:] += grad / np.sqrt(transition_grad_sq)


def _sample_spliced_sequences(words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample word indices of shape (position, sequence), as consecutive runs with random jumps."""
    size = _CHAIN_WORDS * _BATCH_SIZE
    jumps = rng.integers(words, size=size) * (rng.random(size) < 1 / _MEAN_RUN_WORDS)
    return (np.cumsum(jumps + 1) % words).reshape(_BATCH_SIZE, _CHAIN_WORDS).T
