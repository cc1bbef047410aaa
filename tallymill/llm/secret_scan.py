"""Detect credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regex is only evaluated
at the offsets where one of its keywords starts. Formats with a built-in checksum must also pass
checksum validation.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.columns import apply_text_udf, clean_text_col

# Encoding alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against a lowercased copy of the text with every hex digit mapped to "0".
# This lets any run of 16 hex digits be matched as an ordinary keyword.
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase[6:] + string.hexdigits).encode(),
    (string.ascii_lowercase[6:] + "0" * len(string.hexdigits)).encode(),
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
    }
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def passes_crc32(token: str) -> bool:
    """Return whether the last 6 characters are the Base62-encoded CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def passes_base58_check(key: str) -> bool:
    """Return whether the last 4 decoded bytes are a prefix of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def passes_bech32(key: str) -> bool:
    """Return whether a Bech32 string has a valid checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, data)):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords``. The secret value is the
    group named ``value`` if there is one, otherwise the whole match. Non-ASCII characters are
    replaced with ``?`` before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, value: str) -> bool:
        """Return whether a matched value meets ``min_length`` and passes the checksum, if any."""
        return len(value) >= self.min_length and (
            not self.checksum or self.checksum(value)
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)"
        ),
        min_length=12,
    ),
    SecretRule("access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), min_length=18),
    SecretRule("hex", ("0" * 16,), re.compile("(?<![0-9a-f])[0-9a-f]+"), min_length=16),
)

CHECKSUM_RULES = (
    SecretRule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b"),
        checksum=passes_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        re.compile(rf"\b[xyzt]prv[{_BASE58}]{{107}}\b"),
        checksum=passes_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        re.compile(rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b"),
        checksum=passes_bech32,
    ),
)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[SecretRule] = GENERIC_RULES + CHECKSUM_RULES,
) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Each rule selects its
    leftmost non-overlapping matches, then drops those that fail validation. Findings are sorted by
    start offset, with ties broken by rule order. Null or empty text has no findings. Rows are
    scanned independently without a shuffle, so duplicate rows get identical findings.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    return_type = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    return docs.withColumn(
        "secrets",
        apply_text_udf(partial(_scan, rules), return_type, clean_text_col(text_column)),
    )


def _scan(rules: Sequence[SecretRule], texts: pa.Array) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords:
            normalised = _normalise_text(keyword.encode("ascii"))
            automaton.add_word(
                normalised, [*automaton.get(normalised, []), (rule_index, len(keyword))]
            )
    automaton.make_automaton()
    findings = [
        list(_iter_findings(rules, automaton, text)) for text in texts.to_pylist()
    ]
    return pa.array(findings, pa.list_(_FINDING_TYPE))


def _normalise_text(text: bytes) -> str:
    return text.translate(_NORMALISATION_TABLE).decode("ascii")


def _iter_findings(
    rules: Sequence[SecretRule], automaton: ahocorasick.Automaton, text: str
) -> Iterator[tuple[str, int, int, int]]:
    ascii_bytes = text.encode("ascii", "replace")
    keyword_hits = sorted(
        (last_index + 1 - length, rule_index)
        for last_index, rule_entries in automaton.iter(_normalise_text(ascii_bytes))
        for rule_index, length in rule_entries
    )
    text = ascii_bytes.decode("ascii")
    resume_at = [0] * len(rules)
    for start, rule_index in keyword_hits:
        rule = rules[rule_index]
        if start >= resume_at[rule_index] and (
            match := rule.pattern.match(text, start)
        ):
            resume_at[rule_index] = match.end()
            value_group = rule.pattern.groupindex.get("value", 0)
            if rule.accepts(match[value_group]):
                yield rule.kind, start, match.end(), match.start(value_group)
