"""All credentials in this file are fake test data and grant no access."""

import hashlib
import random
import re
import string
import zlib

from tallymill.llm.secret_scan import SecretRule, find_secrets, passes_bech32
from tests.llm.corpus import collect_by_doc_id, create_documents

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def collect_secrets(spark, texts, **options):
    secrets_per_doc = collect_by_doc_id(
        find_secrets(create_documents(spark, texts), **options), "secrets"
    )
    return [
        [(secret.kind, secret.start, secret.end) for secret in secrets]
        for secrets in secrets_per_doc
    ]


def encode_base_n(alphabet, number, width):
    digits = (
        number // len(alphabet) ** exponent % len(alphabet)
        for exponent in reversed(range(width))
    )
    return "".join(alphabet[digit] for digit in digits)


def test_prefiltered_scan_matches_full_regex_scan(spark):
    fragments = [
        "password",
        "PassWD",
        "secretoken",
        "API_key",
        "apikey",
        "toKen",
        "AKIA",
        "akia",
    ]
    fragments += [
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "deadbeef",
        "0123ABCD",
        "QRSTUVW",
        "f",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    expected = [
        sorted(
            (
                (kind, *match.span())
                for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ),
            key=lambda finding: finding[1],
        )
        for text in texts
    ]
    assert {kind for findings in expected for kind, _, _ in findings} == set(
        REFERENCE_PATTERNS
    )
    assert collect_secrets(spark, texts) == expected


def test_offsets_use_code_points_and_min_lengths_are_inclusive(spark):
    texts = [
        "😀 token='" + "a1" * 8,
        "token=" + "z" * 11,
        "AKIA" + "Z" * 14,
        "AKIA" + "Z" * 13,
    ]
    assert collect_secrets(spark, [*texts, "f" * 15, "", None]) == [
        [("assign", 2, 25), ("hex", 9, 25)],
        [],
        [("access", 0, 18)],
        *[[]] * 4,
    ]
    assert (
        collect_by_doc_id(find_secrets(create_documents(spark, texts)), "secrets")[0][
            0
        ].value_start
        == 9
    )


def test_rejects_well_formed_token_with_invalid_checksum(spark):
    body = "MadeUpForThisTestOnlyMadeUpFor"
    token = "ghp_" + body + encode_base_n(BASE62, zlib.crc32(body.encode()), 6)
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet_key = encode_base_n(BASE58, int.from_bytes(payload), 111)
    texts = [
        token,
        wallet_key,
        token.replace("Test", "Tost"),
        wallet_key[:50] + "zz" + wallet_key[52:],
    ]
    assert collect_secrets(spark, texts) == [
        [("registry_token", 0, 40)],
        [("wallet_key", 0, 111)],
        [],
        [],
    ]


def test_bech32_checksum_accepts_spec_vectors_and_rejects_typo():
    assert passes_bech32("A12UEL5L")
    assert passes_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not passes_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxq")


def test_secret_at_end_of_long_text_and_long_match_are_reported_once(spark):
    rule = SecretRule(
        "badge", ("badge-",), re.compile(r"badge-\d+"), checksum=lambda v: "7" in v
    )
    long_text = "x " * 500_000 + "badge-1 badge-7"
    assert collect_secrets(spark, [long_text], rules=[rule]) == [
        [("badge", 1_000_008, 1_000_015)]
    ]
    assert collect_secrets(spark, ["a" * 200_000]) == [[("hex", 0, 200_000)]]
