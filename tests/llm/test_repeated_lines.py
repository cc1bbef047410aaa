import random
from collections import Counter

from tallymill.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpus import MANY_PARTITIONS_CONF, collect_by_doc_id, create_documents
from tests.support.checks import configured, get_physical_plan, collect_sorted


def collect_dedup_results(docs_df, **options):
    rows = collect_by_doc_id(drop_repeated_lines(docs_df, **options))
    return [(row.kept_text, row.n_lines, row.n_dropped) for row in rows]


def test_line_deduplication_matches_python_reference(spark):
    def normalize(line):
        return line.encode().strip().lower()

    rng = random.Random(3)
    line_pool = [
        f"{pad}{prefix}{n}{pad}"
        for prefix in "aAéÉ"
        for n in range(12)
        for pad in ["", "\r", "\xa0"]
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, "", " \t"], k=rng.randrange(14)))
        for _ in range(150)
    ]
    doc_frequency = Counter(
        line for text in texts for line in set(map(normalize, text.split("\n")))
    )
    expected = []
    for text in texts:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < 10
        ]
        expected.append(
            ("\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    with configured(spark, MANY_PARTITIONS_CONF):
        assert collect_dedup_results(create_documents(spark, texts)) == expected


def test_counts_lines_once_per_document_and_preserves_blank_lines(spark):
    texts = ["Menu\nown\n\n menu\t", "MENU", "x\nx\nx\n", "\n", None]
    assert collect_dedup_results(create_documents(spark, texts), min_documents=2) == [
        ("own\n", 4, 2),
        ("", 1, 1),
        ("x\nx\nx\n", 4, 0),
        ("\n", 2, 0),
        ("", 1, 0),
    ]


def test_duplicate_rows_count_once_and_null_ids_count_separately(spark):
    docs_df = create_documents(
        spark, ["a", "a", "b\n1", "b\n2"], doc_id=[1, 1, None, None]
    )
    kept_texts = collect_sorted(
        drop_repeated_lines(docs_df, min_documents=2), "kept_text"
    )
    assert kept_texts == [("1",), ("2",), ("a",), ("a",)]


def test_reassembles_long_document_without_python_udfs(spark):
    docs_df = create_documents(spark, ["shared\nown\n" * 100_000, "shared"])
    assert collect_dedup_results(docs_df, min_documents=2)[0] == (
        "own\n" * 100_000,
        200_001,
        100_000,
    )
    assert "Python" not in get_physical_plan(drop_repeated_lines(docs_df))
