"""Detect benchmark items that have leaked into training documents.

Each passage of each document is used as a query against a BM25 index of the items. Items that reach
their score threshold are then verified word by word against the text surrounding the passage.
"""

import logging
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    split,
    xxhash64,
)

from tallymill.llm.bm25 import Bm25Index, CollectionStats
from tallymill.llm.columns import (
    quoted_col,
    apply_text_udf,
    unique_column_name,
    clean_text_col,
)
from tallymill.llm.ragged import (
    WordBatch,
    to_list_array,
    to_struct_array,
    tokenize_lexical,
    lengths_to_offsets,
    offsets_to_row_ids,
    row_sums,
)
from tallymill.operators.frames import aggregate, union_by_name
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import materialize

log = logging.getLogger(__name__)

_EVIDENCE_SCHEMA = "bm25: double, question_overlap: double, answer_overlap: double, shares_run: boolean"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging an item as leaked. Matching ignores case and punctuation.

    An item is leaked if a document contains ``run_words`` consecutive words of it, or the whole
    item if it is shorter. These exact matches are always detected. To catch edited copies, an item
    is also leaked if n-grams of ``phrase_words`` words around a retrieved passage cover at least
    ``min_overlap`` of both its question and its answer. Items shorter than one n-gram occur in long
    texts by chance, so they only match if they make up at least ``min_overlap`` of a text's words.
    """

    run_words: int = 13
    phrase_words: int = 4
    min_overlap: float = 0.6

    def __post_init__(self) -> None:
        if not 0 < self.phrase_words <= self.run_words or not 0 < self.min_overlap <= 1:
            raise ValueError(
                "need 1 <= phrase_words <= run_words and 0 < min_overlap <= 1"
            )


def split_answers(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split each text into question and answer. The last line of a multiline text is the answer."""
    lines_df = benchmark.select(
        quoted_col(id_column).alias("item_id"),
        split(btrim(clean_text_col(text_column), lit("\n")), "\n").alias("lines"),
    )
    return lines_df.selectExpr(
        "item_id",
        "array_join(slice(lines, 1, greatest(size(lines) - 1, 1)), '\n') AS question",
        "if(size(lines) > 1, element_at(lines, -1), NULL) AS answer",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
    max_index_bytes: int = 8_000_000,
    result_column: str = "leaks",
) -> DataFrame:
    """Add a column of leaked items. ``items`` must have ``item_id``, ``question`` and ``answer``.

    Each leak holds the ``item_id``, its best passage's ``bm25`` score, ``question_overlap`` and
    ``answer_overlap`` (null for a part with no words) and the ``shares_run`` flag. Leaks are sorted
    by item ID. Duplicate items count once, different IDs with the same text are all reported, and
    null IDs stay null. The list is empty if the text is null or empty, or if there are no items.

    Each index holds up to ``max_index_bytes`` of items, plus at most one item, and is sent to every
    task to avoid shuffling the documents. Larger item sets are partitioned into several indexes.
    Each extra index rescans the texts and materializes only its leaks, which are joined back with a
    broadcast join if small enough. IDF is computed over all items, so partitioning does not affect
    the result.
    """
    items = items.select(
        "item_id",
        *(clean_text_col(name).alias(name) for name in ("question", "answer")),
    )
    return_type = f"array<struct<item_id: {items.schema[0].dataType.simpleString()}, {_EVIDENCE_SCHEMA}>>"
    text_col = clean_text_col(text_column)
    empty_array = array().cast(return_type)
    indexes = _build_indexes(items.distinct(), rule, max_index_bytes)
    search_exprs = (
        apply_text_udf(index.leaks, return_type, text_col) for index in indexes
    )
    leaks_column, digest_column, extra_column = (
        unique_column_name(docs, base) for base in ("leaks", "digest", "further")
    )

    checked_df = docs.withColumn(leaks_column, next(search_exprs, empty_array))
    if extra_leak_dfs := [_store_leaks(docs, text_col, expr) for expr in search_exprs]:
        merged_df = aggregate(
            union_by_name(extra_leak_dfs),
            ["digest"],
            leaks="flatten(collect_list(leaks))",
        )
        merged_df = materialize(
            merged_df.toDF(digest_column, extra_column), "further-leaks"
        )
        checked_df = (
            checked_df.join(
                broadcast_if_small(merged_df),
                sha2(text_col, 256) == col(digest_column),
                "left",
            )
            .withColumn(
                leaks_column, concat(leaks_column, coalesce(extra_column, empty_array))
            )
            .drop(digest_column, extra_column)
        )
    return checked_df.withColumn(result_column, sort_array(leaks_column)).drop(
        leaks_column
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks, preserving the input schema."""
    leaks_column = unique_column_name(docs, "found")
    checked_df = find_leaks(docs, items, rule, text_column, result_column=leaks_column)
    return checked_df.filter(size(leaks_column) == 0).drop(leaks_column)


def _store_leaks(docs: DataFrame, text_col: Column, search_expr: Column) -> DataFrame:
    """Materialize one index's ``leaks`` for each distinct matching text, keyed by ``digest``."""
    contaminated_df = docs.select(
        text_col.alias("text"), search_expr.alias("leaks")
    ).filter("size(leaks) > 0")
    hashed_df = contaminated_df.selectExpr("sha2(text, 256) AS digest", "leaks")
    return materialize(hashed_df.dropDuplicates(["digest"]), "index-leaks")


def _build_indexes(
    items: DataFrame, rule: LeakRule, max_bytes: int
) -> Iterator["_ItemIndex"]:
    """Yield one index per hash partition of items, doubling the partition count until each fits."""
    words_col = apply_text_udf(
        _tokenize_texts, "array<string>", concat_ws(" ", "question", "answer")
    )
    tokenized_df = materialize(
        items.withColumn("words", words_col).filter("size(words) > 0"), "test-items"
    )
    num_items, mean_length, num_short = tokenized_df.selectExpr(
        "count(*)", "avg(size(words))", f"count_if(size(words) < {rule.phrase_words})"
    ).first()
    if num_short:
        log.warning(
            "%d items are shorter than a phrase and match only texts of little else",
            num_short,
        )

    size_expr = "octet_length(question) + octet_length(answer) + 8"
    num_partitions = 1
    while True:
        partitioned_df = tokenized_df.withColumn(
            "part", pmod(xxhash64(*items.columns), num_partitions)
        )
        sizes_df = aggregate(
            partitioned_df,
            ["part"],
            beside_largest=f"sum({size_expr}) - max({size_expr})",
        )
        if sizes_df.filter(col("beside_largest") > max_bytes).isEmpty():
            break
        num_partitions *= 2
    terms_df = partitioned_df.selectExpr(
        "part", "explode(array_distinct(words)) AS word"
    )
    doc_freq_df = aggregate(
        terms_df, ["word"], holders="count(*)", parts="collect_set(part)"
    )
    doc_freq_df = materialize(
        doc_freq_df.selectExpr("word", "holders", "explode(parts) AS part"), "terms"
    )

    for partition_id in range(num_partitions):
        table = (
            partitioned_df.filter(col("part") == partition_id)
            .select(items.columns)
            .toArrow()
        )
        if len(table):
            table = table.sort_by([(name, "ascending") for name in items.columns])
            item_words = _tokenize_items(table)
            term_stats = doc_freq_df.filter(col("part") == partition_id).toArrow()
            doc_freqs = term_stats["holders"].take(
                pc.index_in(item_words.distinct, term_stats["word"])
            )
            collection_stats = CollectionStats(
                num_items, mean_length, doc_freqs.to_numpy()
            )
            edited_score_fn = partial(_edited_copy_scores, item_words.offsets, rule)
            index = Bm25Index.build(
                item_words.ids,
                item_words.offsets[::2],
                rule.run_words,
                collection_stats,
                edited_score_fn,
            )
            yield _ItemIndex(table["item_id"].combine_chunks(), item_words, index, rule)


def _edited_copy_scores(
    parts: np.ndarray, rule: LeakRule, shares: np.ndarray
) -> np.ndarray:
    """Return each item's minimum best-passage score over edited copies that count as leaks.

    A copy of up to ``run_words`` words fits entirely in one passage. For longer copies, a passage
    is only guaranteed to contain a fraction. From ``3 * run_words`` words on, that fraction scores
    higher than an exact run.
    """
    run_words = rule.run_words
    lengths = np.diff(parts[::2])
    min_weights = (
        _min_cover_weights(shares, parts, rule, 3 * run_words)
        .reshape(-1, 2)
        .sum(axis=1)
    )
    passage_fraction = np.minimum((lengths + run_words) / (2 * lengths), 1)
    return np.where(lengths <= 3 * run_words, min_weights * passage_fraction, np.inf)


def _min_cover_weights(
    shares: np.ndarray, parts: np.ndarray, rule: LeakRule, max_words: int
) -> np.ndarray:
    """Return the minimum weight of an n-gram cover that reaches ``min_overlap`` for each part.

    Handles parts of up to ``max_words`` words. The dynamic programming tables hold the minimum
    weight for each number of covered words, up to the current word.
    """
    lengths = np.diff(parts)
    ngram_size = rule.phrase_words
    positions = np.arange(max_words)
    word_indices = np.where(
        positions < lengths[:, None], parts[:-1, None] + positions, -1
    )
    word_weights = np.append(shares, np.inf)[word_indices]

    def extend_cover(table: np.ndarray, end: int, count: int) -> np.ndarray:
        shifted = np.pad(
            table[:, :-count], ((0, 0), (count, 0)), constant_values=np.inf
        )
        return shifted + word_weights[:, end - count : end].sum(axis=1, keepdims=True)

    ending_here = np.full((len(lengths), max_words + 1), np.inf)
    best = deque(
        [np.where(np.arange(max_words + 1) == 0, 0, ending_here)] * ngram_size,
        maxlen=ngram_size,
    )
    for end in range(ngram_size, max_words + 1):
        ending_here = np.minimum(
            extend_cover(ending_here, end, 1), extend_cover(best[0], end, ngram_size)
        )
        best.append(np.minimum(best[-1], ending_here))
    meets_overlap = (
        np.arange(max_words + 1) / np.maximum(lengths, 1)[:, None] >= rule.min_overlap
    )
    min_weights = np.where(meets_overlap, best[-1], np.inf).min(axis=1)
    return np.where(lengths < ngram_size, row_sums(shares, parts), min_weights)


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    words = tokenize_lexical(texts)
    return to_list_array(words.distinct.take(words.ids), words.offsets)


def _tokenize_items(items: pa.Table) -> WordBatch:
    """Tokenize items into a batch of alternating question and answer rows."""
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    return tokenize_lexical(
        pa.array([part for pair in qa_pairs for part in pair], pa.string())
    )


def _iter_ngrams(words: list[int], ngram_size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(ngram_size)))


def _ngram_overlap(
    part: list[int], context: list[int], phrase_words: int
) -> float | None:
    """Return the fraction of a question's or answer's words covered by n-grams of the context."""
    ngram_size = min(phrase_words, len(part))
    context_ngrams = set(_iter_ngrams(context, ngram_size))
    covered = set()
    for start, ngram in enumerate(_iter_ngrams(part, ngram_size)):
        if ngram in context_ngrams:
            covered.update(range(start, start + ngram_size))
    return len(covered) / len(part) if part else None


@dataclass(frozen=True)
class _ItemIndex:
    item_ids: pa.Array
    parts: WordBatch
    index: Bm25Index
    rule: LeakRule

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text."""
        words = tokenize_lexical(texts)
        word_to_term = (
            pc.index_in(words.distinct, self.parts.distinct).fill_null(-1).to_numpy()
        )
        terms = np.append(word_to_term[words.ids], -1)

        rows = []
        for (text_idx, item_idx), hits in sorted(
            self._retrieve(terms, words.offsets).items()
        ):
            starts, scores = zip(*sorted(hits))
            text_terms = terms[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            if evidence := self._verify(item_idx, text_terms, starts):
                rows.append((text_idx, item_idx, max(scores), *evidence))
        text_idx, item_idx, bm25, question_overlap, answer_overlap, shares_run = (
            zip(*rows) if rows else [()] * 6
        )
        leaks = to_struct_array(
            item_id=self.item_ids.take(pa.array(item_idx, pa.int64())),
            bm25=pa.array(bm25, pa.float64()),
            question_overlap=pa.array(question_overlap, pa.float64()),
            answer_overlap=pa.array(answer_overlap, pa.float64()),
            shares_run=pa.array(shares_run, pa.bool_()),
        )
        return to_list_array(
            leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return the start and score of each matching passage, grouped by text and item.

        Passages overlap so that every run of ``run_words`` words falls entirely within one of them.
        """
        stride = self.rule.run_words
        passage_offsets = lengths_to_offsets(np.maximum(np.diff(offsets) // stride, 1))
        text_indices = offsets_to_row_ids(passage_offsets)
        starts = (np.arange(len(text_indices)) - passage_offsets[text_indices]) * stride
        positions = (offsets[text_indices] + starts)[:, None] + np.arange(
            2 * stride - 1
        )
        queries = terms[
            np.where(positions < offsets[text_indices + 1][:, None], positions, -1)
        ]

        hits = defaultdict(list)
        passages, items, scores = self.index.search(queries)
        item_lengths = np.diff(self.parts.offsets[::2])[items]
        text_fraction = item_lengths / np.diff(offsets)[text_indices[passages]]
        is_eligible = (item_lengths >= self.rule.phrase_words) | (
            text_fraction >= self.rule.min_overlap
        )
        passages = passages[is_eligible]
        items = items[is_eligible]
        scores = scores[is_eligible]
        for text_idx, item_idx, start, score in zip(
            text_indices[passages].tolist(),
            items.tolist(),
            starts[passages].tolist(),
            scores.tolist(),
        ):
            hits[text_idx, item_idx].append((start, score))
        return hits

    def _verify(
        self, item_idx: int, text_terms: np.ndarray, starts: tuple[int, ...]
    ) -> tuple[float | None, float | None, bool] | None:
        """Return both overlaps and the ``shares_run`` flag, or None if the item has not leaked."""
        item_start, answer_start, item_end = self.parts.offsets[
            2 * item_idx : 2 * item_idx + 3
        ].tolist()
        item_terms = self.parts.ids[item_start:item_end].tolist()
        context, window_end = [], 0
        for start in starts:
            window_start = max(start - len(item_terms), window_end)
            context += [-1] * (window_start > window_end)
            window_end = start + 2 * self.rule.run_words + len(item_terms)
            context += text_terms[window_start:window_end].tolist()

        question_overlap, answer_overlap = (
            _ngram_overlap(part, context, self.rule.phrase_words)
            for part in (
                item_terms[: answer_start - item_start],
                item_terms[answer_start - item_start :],
            )
        )
        run_length = min(self.rule.run_words, len(item_terms))
        shares_run = not set(_iter_ngrams(item_terms, run_length)).isdisjoint(
            _iter_ngrams(context, run_length)
        )
        lowest_overlap = min(
            overlap
            for overlap in (question_overlap, answer_overlap)
            if overlap is not None
        )
        has_leaked = shares_run or lowest_overlap >= self.rule.min_overlap
        return (question_overlap, answer_overlap, shares_run) if has_leaked else None
