"""Test comparisons between builds with different schemas."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tallymill import Folder
from tallymill.audits.queries import compare_stored_builds
from tallymill.operators.compare import count_column_changes
from tests.support.checks import sort_nulls_last, collect_sorted


def test_reports_schema_changes_and_compares_shared_columns(spark, tmp_path):
    prod, dev, findings = (
        Folder(str(tmp_path / name)) for name in ("prod", "dev", "findings")
    )
    prod_rows = [("main", 1, 0.5, "007", "x"), ("main", 2, 1.5, "8", "y")]
    dev_rows = [
        (True, 7, Decimal("0.5"), 1, "main"),
        (False, 8, Decimal("1.5"), 2, "main"),
    ]
    prod_schema = "source_relation string, k int, amount double, code string, a string"
    dev_schema = (
        "b boolean, code int, amount decimal(19,4), k long, source_relation string"
    )
    prod.write("r", spark.createDataFrame(prod_rows, prod_schema))
    dev.write("r", spark.createDataFrame(dev_rows, dev_schema))

    counts_df = compare_stored_builds(spark, prod, dev, findings, ["r"])
    assert collect_sorted(counts_df) == [("r", "main", 2, 2, 1, 1, False)]
    assert collect_sorted(findings.read(spark, "r_diff"), "code", "source") == [
        ("007", "from prod"),
        ("7", "from dev"),
    ]
    assert collect_sorted(findings.read(spark, "r_column_diff")) == [
        ("a", "string", None),
        ("amount", "double", "decimal(19,4)"),
        ("b", None, "boolean"),
        ("code", "string", "int"),
        ("k", "int", "bigint"),
    ]


def test_column_change_counts_match_set_based_reference_implementation(spark):
    rng = random.Random(3)
    columns = ["source_relation", "k", "a.text", "number", "steady"]

    def generate_rows(source_relations):
        keys = [
            (rng.choice(source_relations), rng.choice([None, *range(60)]))
            for _ in range(150)
        ]
        texts = [None, "", "null", "é", "é"]
        numbers = [None, math.nan, math.nan, 1.0]
        return [
            (*key, rng.choice(texts), rng.choice(numbers), 1, 0)
            for key in keys + keys[:9]
        ]

    def group_values_by_key(rows):
        values_by_key = defaultdict(lambda: defaultdict(set))
        for row in rows:
            for column, value in zip(columns, row):
                values_by_key[row[:2]][column].add(repr(value))
        return values_by_key

    prod_rows = generate_rows(["east", None, "closed"])
    dev_rows = generate_rows(["east", None])
    prod = group_values_by_key(prod_rows)
    dev = group_values_by_key(dev_rows)
    expected = []
    for source_relation in ("east", None, "closed"):
        prod_keys, dev_keys = (
            {key for key in side if key[0] == source_relation} for side in (prod, dev)
        )
        counts = (
            len(prod_keys & dev_keys),
            len(prod_keys - dev_keys),
            len(dev_keys - prod_keys),
        )
        expected += [(source_relation, "old", "removed", *counts, None)]
        expected += [(source_relation, "new", "added", *counts, None)]
        for column in columns:
            changed_count = sum(
                prod[key][column] != dev[key][column] for key in prod_keys & dev_keys
            )
            expected.append(
                (
                    source_relation,
                    column,
                    "changed" if changed_count else "same",
                    *counts,
                    changed_count,
                )
            )

    shared_schema = (
        "source_relation string, k int, `a.text` string, number double, steady int"
    )
    dfs = (
        spark.createDataFrame(rows, f"{shared_schema}, {extra_column} int")
        for rows, extra_column in ((prod_rows, "old"), (dev_rows, "new"))
    )
    assert collect_sorted(count_column_changes(*dfs, ["k"])) == sort_nulls_last(
        expected
    )


def test_heavily_duplicated_key_does_not_cause_join_explosion(spark):
    prod_df = spark.range(200_000).selectExpr(
        "'main' AS source_relation", "0 AS k", "map(1, id) AS v"
    )
    result_df = count_column_changes(
        prod_df, prod_df.filter("v[1] <> 7"), ["k"]
    ).filter("status <> 'same'")
    assert collect_sorted(result_df) == [("main", "v", "changed", 1, 0, 0, 1)]
    with pytest.raises(ValueError, match="key columns"):
        count_column_changes(prod_df, prod_df.drop("k"), ["k"])
