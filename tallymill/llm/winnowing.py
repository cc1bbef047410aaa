"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in Spark expressions.

Each n-gram of ``gram`` words gets a rolling hash, and the minimum of every ``window`` consecutive
hashes is selected along with its position. Two texts that share ``gram + window - 1`` consecutive
words are therefore guaranteed to share a selected hash within that passage, and matches shorter
than ``gram`` words are ignored. Short texts yield too few word-level hashes for comparison, so they
also get a character-level fingerprint.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.columns import let, clean_text_col

# Unicode blocks for scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)

# Matches a run of letters and digits, one character of an unspaced script, or one symbol.
WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[{_UNSPACED_SCRIPT_RANGES}\p{{S}}]"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
NON_WHITESPACE_PATTERN = r"\S"

# With the default window, this many hashes correspond to about 40 words, and at most 67.
_SHORT_FINGERPRINT_SIZE = 8
_FINE_GRAM, _FINE_WINDOW = 3, 2

_FINGERPRINT_TYPE = "array<struct<position: int, hash: bigint>>"

# Each F.aggregate step copies the accumulator array, so the rolling hash restarts for each block.
_ROLLING_HASH_BLOCK_SIZE = 16


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    gram: int = 4,
    window: int = 8,
    token: str = WORD_PATTERN,
) -> DataFrame:
    """Add a ``fingerprint`` column computed per row by :func:`winnow`, without a shuffle.

    Texts with a short fingerprint also get ``fine_marks``, a character-level fingerprint that
    ignores whitespace. It is an empty array for longer, null or empty texts.
    """
    text = clean_text_col(text_column)
    is_short = size("fingerprint") <= _SHORT_FINGERPRINT_SIZE
    char_fingerprint = when(
        is_short, winnow(text, _FINE_GRAM, _FINE_WINDOW, NON_WHITESPACE_PATTERN)
    )
    fingerprinted = docs.withColumn("fingerprint", winnow(text, gram, window, token))
    return fingerprinted.withColumn(
        "fine_marks", char_fingerprint.otherwise(array().cast(_FINGERPRINT_TYPE))
    )


def winnow(
    text: Column, gram: int = 4, window: int = 8, token: str = WORD_PATTERN
) -> Column:
    """Return a text's fingerprint: the ``position`` and ``hash`` of each selected n-gram, in order.

    Words are the matches of the ``token`` regex in the lowercased text, indexed from 0. Ties within
    a window go to the rightmost hash. Text too short for a full n-gram or window yields a single
    entry, and text that is null or has no words yields an empty array.
    """
    if not 0 < gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63, and window at least 1")

    def select_min_hashes(hashes: Column) -> Column:
        return transform(
            array_distinct(_window_minima(hashes, window)),
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    def build_fingerprint(word_hashes: Column) -> Column:
        fingerprint = when(
            size(word_hashes) > 0,
            let(_rolling_hashes(word_hashes, gram), select_min_hashes),
        )
        return fingerprint.otherwise(array().cast(_FINGERPRINT_TYPE))

    words = regexp_extract_all(lower(text), lit(token), 0)
    return let(transform(words, lambda word: xxhash64(word)), build_fingerprint)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def document_similarity(left: Column, right: Column) -> Column:
    """Return :func:`fingerprint_similarity` for two structs of ``fingerprint`` and ``fine_marks``.

    Compares the character-level ``fine_marks`` if both documents have them or if both word-level
    fingerprints are empty. Otherwise compares the word-level fingerprints.
    """
    both_have_char_hashes = (
        least(size(left["fine_marks"]), size(right["fine_marks"])) > 0
    )
    either_has_word_hashes = size(left["fingerprint"]) + size(right["fingerprint"]) > 0
    char_similarity = fingerprint_similarity(left["fine_marks"], right["fine_marks"])
    word_similarity = fingerprint_similarity(left["fingerprint"], right["fingerprint"])
    return when(
        both_have_char_hashes | ~either_has_word_hashes, char_similarity
    ).otherwise(word_similarity)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(pairs, ",")


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))
        if shift
        else bits
    )


def _rolling_hashes(word_hashes: Column, gram: int) -> Column:
    """Return the cyclic polynomial hash (buzhash) of each n-gram.

    Each step rotates the previous hash, XORs out the outgoing word and XORs in the incoming word.
    """

    def hash_block(start: Column) -> Column:
        def append_next_hash(acc: Column, incoming: Column) -> Column:
            outgoing = _rotate_left(word_hashes[start + size(acc) - 1], gram)
            next_hash = (
                _rotate_left(element_at(acc, -1), 1)
                .bitwiseXOR(outgoing)
                .bitwiseXOR(incoming)
            )
            return concat(acc, array(next_hash))

        terms = (
            _rotate_left(
                coalesce(get(word_hashes, start + offset), lit(0)), gram - 1 - offset
            )
            for offset in range(gram)
        )
        initial = array(reduce(lambda left, right: left.bitwiseXOR(right), terms))
        incoming_hashes = F.slice(
            word_hashes, start + gram + 1, _ROLLING_HASH_BLOCK_SIZE - 1
        )
        return aggregate(
            incoming_hashes, initial.cast("array<bigint>"), append_next_hash
        )

    last_start = greatest(size(word_hashes) - gram, lit(0))
    return flatten(
        transform(
            sequence(lit(0), last_start, lit(_ROLLING_HASH_BLOCK_SIZE)), hash_block
        )
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the position of the rightmost minimum in each sliding window.

    Each pass doubles the width covered, up to ``window``.
    """

    def merge_windows(shift: int, minima: Column) -> Column:
        step = least(lit(shift), size(minima) - 1)
        count = size(minima) - step
        return zip_with(
            F.slice(minima, 1, count),
            F.slice(minima, step + 1, count),
            lambda left, right: when(hashes[left] < hashes[right], left).otherwise(
                right
            ),
        )

    minima, width = sequence(lit(0), size(hashes) - 1), 1
    while width < window:
        shift = min(width, window - width)
        minima, width = let(minima, partial(merge_windows, shift)), width + shift
    return minima
