"""Test the distributed operators against brute-force Python implementations."""

import random
import statistics
from decimal import Decimal

import pytest

from tallymill.operators.compare import diff_tables
from tallymill.operators.graphs import connected_components, resolve_roots
from tallymill.operators.medians import exact_median
from tallymill.operators.ordered import (
    forward_fill,
    with_previous_row,
    with_running_total,
)
from tests.support.checks import configured, sort_nulls_last, collect_sorted


@pytest.fixture
def many_slices(spark):
    """Force many shuffle partitions so that groups and ties span partition boundaries."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, no_coalesce_conf):
        yield


def nulls_last_key(value):
    return (value is None, value or 0)


@pytest.mark.parametrize("seed", range(3))
def test_running_total(spark, many_slices, seed):
    rng = random.Random(seed)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", None, str(rng.randrange(20))]),
            rng.choice([5, 5, None, rng.randrange(12), rng.randrange(12)]),
            rng.randrange(-9, 10),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(data, "g string, o int, v int")
    expected = [
        (
            g,
            o,
            v,
            sum(
                v2
                for g2, o2, v2 in data
                if g2 == g and nulls_last_key(o2) <= nulls_last_key(o)
            ),
        )
        for g, o, v in data
    ]
    assert collect_sorted(
        with_running_total(df, ["g"], ["o"], "v", "total")
    ) == sort_nulls_last(expected)


def test_running_total_distributes_identical_rows_across_partitions(spark, many_slices):
    duplicates_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "'g' AS g", "1 AS o", "1 AS v"
    )
    totals_df = with_running_total(duplicates_df, ["g"], ["o"], "v", "total")
    assert collect_sorted(totals_df.groupBy("total").count()) == [(8000, 8000)]
    assert len(totals_df.inputFiles()) >= 8


@pytest.mark.parametrize("count", [1, 30, 400])
def test_previous_row(spark, many_slices, count):
    rng = random.Random(count)
    data = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(50))]), o)
        for o in range(count)
    ]
    expected = [
        (g, o, max((o2 for g2, o2 in data if g2 == g and o2 < o), default=None))
        for g, o in data
    ]
    result_df = with_previous_row(
        spark.createDataFrame(data, "g string, o int"), ["g"], ["o"]
    )
    assert collect_sorted(result_df, "g", "o", "previous.o") == sort_nulls_last(
        expected
    )


def test_forward_fill(spark, many_slices):
    rng = random.Random(0)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", None]),
            n,
            rng.choice([None] * 40 + [n]),
            rng.choice([None, n]),
        )
        for n in range(400)
    ]
    expected, last_values = [], {}
    for group, order, *values in data:
        previous = last_values.get(group, (None, None))
        last_values[group] = [
            old if new is None else new for old, new in zip(previous, values)
        ]
        expected.append((group, order, *last_values[group]))
    df = spark.createDataFrame(data, "g string, o int, rare int, common int")
    assert collect_sorted(
        forward_fill(df, ["g"], ["o"], ["rare", "common"])
    ) == sort_nulls_last(expected)


def test_exact_median(spark, many_slices):
    rng = random.Random(0)
    step = Decimal("0.0001")
    groups = {
        "single": [Decimal(7)],
        "far apart": [Decimal(0), Decimal(10) ** 14],
        "constant": [Decimal(3)] * 50,
        "beyond doubles": [Decimal(9) * 10**14 + step * n for n in range(40)],
        "odd": [step * rng.randrange(10**7) for _ in range(301)],
        None: [step * rng.randrange(30) for _ in range(300)],
    }
    data = [(group, size) for group, sizes in groups.items() for size in sizes]
    df = spark.createDataFrame(data, "g string, size decimal(19,4)")
    expected = [
        (group, len(sizes), statistics.median(sizes)) for group, sizes in groups.items()
    ]
    assert collect_sorted(exact_median(df, ["g"], "size")) == sort_nulls_last(expected)


def traverse_links(links, start):
    visited, node = {start}, links[start]
    while links.get(node) is not None:
        if node in visited:
            return None, None, "cycle"
        visited.add(node)
        node = links[node]
    return node, len(visited), "original" if node in links else "missing"


def test_resolve_roots(spark):
    rng = random.Random(0)
    links = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(300)}
    links |= {f"loop{n}": f"loop{(n + 1) % 64}" for n in range(64)}
    links |= {"self": "self", "into loop": "loop3", "dangling": ""}
    links |= {
        f"r{n}": rng.choice([f"r{rng.randrange(110)}"] * 9 + [None]) for n in range(100)
    }
    nodes = [("one", *pair) for pair in links.items()] + [("two", "chain5", "chain4")]
    df = spark.createDataFrame(
        nodes, "source_relation string, node string, link string"
    )
    expected = [
        ("one", node, *traverse_links(links, node))
        for node in links
        if links[node] is not None
    ]
    expected.append(("two", "chain5", "chain4", 1, "missing"))
    assert collect_sorted(resolve_roots(df)) == sort_nulls_last(expected)


def test_connected_components(spark):
    rng = random.Random(0)
    shuffled_nodes = [f"s{n}" for n in rng.sample(range(200), 200)]
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(f"o{n:03d}", f"o{n + 1:03d}") for n in range(200)]
    edges += [("z hub", f"spoke{n}") for n in range(100)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        ("c", node, min(group))
        for node, group in components.items()
        if node != min(group)
    ]
    df = spark.createDataFrame(
        [("c", *edge) for edge in edges],
        "source_relation string, node string, other string",
    )
    assert collect_sorted(connected_components(df)) == sort_nulls_last(expected)


def test_diff_tables_uses_set_semantics(spark):
    prod_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "a"), (2, "a")], "k int, v string"
    )
    dev_df = spark.createDataFrame([(None, 1), ("A", 2)], "v string, k int")
    assert collect_sorted(diff_tables(prod_df, dev_df)) == [
        (2, "A", "from dev"),
        (2, "a", "from prod"),
    ]
    assert collect_sorted(diff_tables(prod_df, dev_df.drop("v"))) == []
    with pytest.raises(ValueError, match="no column in common"):
        diff_tables(prod_df.drop("k"), dev_df.drop("v"))
