"""Test the reusable operators against brute-force Python reference implementations."""

from collections import Counter
from datetime import date, datetime
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.comparing import collect_sorted_rows
from trastienda.operators import ordered
from trastienda.operators.asof import as_of_join
from trastienda.operators.components import connected_components
from trastienda.operators.constraints import find_all_violations
from trastienda.operators.dedupe import dedupe_keep_first, dedupe_keep_last
from trastienda.operators.evolution import add_column, apply_defaults
from trastienda.operators.frames import explode_range
from trastienda.operators.itemsets import frequent_itemsets
from trastienda.operators.keys import assign_unique_ids
from trastienda.operators.lookups import resolve_key, find_unmatched_keys
from trastienda.operators.merge import upsert
from trastienda.operators.ordered import WindowFrame
from trastienda.operators.periods import PeriodIndex
from trastienda.operators.spelling import find_one_edit_matches
from trastienda.schemas import stored
from trastienda.schemas.model import ID, Field

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_across_partitions(spark, thin_slices, keys):
    rng = Random(1)
    group_keys = [rng.choice([None, None, "a", "a", f"k{i}"]) for i in range(300)]
    rows = [
        (key, rng.choice([None, 1, 2]), i, i % 7 or None)
        for i, key in enumerate(group_keys)
    ]
    result = ordered.accumulate(
        spark.createDataFrame(rows, "key string, time int, id int, value int"),
        keys,
        ["time", "id"],
        through=ordered.running_sum("value"),
        before=ordered.running_max("value", WindowFrame.BEFORE),
        after=ordered.running_sum("value", WindowFrame.AFTER),
    )
    for row in result.collect():
        group = [other for other in rows if not keys or other[0] == row.key]
        sort_key = (row.time or 0, row.id)
        preceding = [
            value for _, time, i, value in group if value and (time or 0, i) < sort_key
        ]
        following = [
            value for _, time, i, value in group if value and (time or 0, i) > sort_key
        ]
        assert row.through == (sum(preceding) + (row.value or 0) or None)
        assert (row.before, row.after) == (
            max(preceding, default=None),
            sum(following) or None,
        )
    assert result.count() == len(rows)


def test_as_of_join(spark, thin_slices):
    rng = Random(2)
    left_rows, right_rows = (
        [(rng.choice("aaab"), rng.randrange(9), i) for i in range(n)] for n in (90, 9)
    )
    dfs = (
        spark.createDataFrame(rows, "key string, day int, id int")
        for rows in (left_rows, right_rows)
    )
    joined = as_of_join(*dfs, ["key"], "day", "id").collect()
    assert {row.id: row.match and tuple(row.match) for row in joined} == {
        i: max((r[1:] for r in right_rows if r[0] == key and r[1] <= day), default=None)
        for key, day, i in left_rows
    }


@pytest.mark.parametrize("positions", [[], [7, -2, 40], [-(2**63), 0, 2**63 - 1]])
def test_assigned_ids_are_unique_and_bounded_regardless_of_row_values(spark, positions):
    df = spark.createDataFrame([(position,) for position in positions], "position long")
    ids = [
        new_id
        for (new_id,) in collect_sorted_rows(assign_unique_ids(df, after=10), "id")
    ]
    assert ids == sorted(set(ids)) and len(ids) == len(positions)
    assert all(10 < new_id < 10_000 for new_id in ids)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), *[st.sampled_from([None, 1, 2])] * 2),
        max_size=8,
    )
)
def test_batch_upsert_matches_sequential_upserts(spark, batch):
    expected = {"a": [5, 5], "z": [6, 6]}
    for key, fixed, mutable in batch:
        expected.setdefault(key, [fixed, None])[1] = mutable
    schema = "key string, fixed int, mutable int"
    target_df = spark.createDataFrame(
        [(3, "a", 5, 5), (9, "z", 6, 6)], f"id long, {schema}"
    )
    source_df = spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(batch)], f"seq int, {schema}"
    )

    merged = upsert(
        target_df, source_df.repartition(3), "key", "seq", ["mutable"], 9
    ).table.collect()
    assert {row.key: [row.fixed, row.mutable] for row in merged} == expected
    assert sorted(row.id for row in merged) == [3, *range(9, 8 + len(expected))]
    assert {(3, "a"), (9, "z")} <= {(row.id, row.key) for row in merged}


def test_dedupe_keeps_whole_rows(spark):
    df = spark.createDataFrame(
        [(2, "a", "x"), (1, "a", None)], "seq int, key string, v string"
    )
    assert collect_sorted_rows(dedupe_keep_first(df, ["key"], "seq")) == [
        (1, "a", None)
    ]
    assert collect_sorted_rows(dedupe_keep_last(df, ["key"], "seq")) == [(2, "a", "x")]


def test_duplicate_lookup_keys_resolve_to_max_id_and_nulls_never_match(spark):
    colors_df = spark.createDataFrame(
        [(1, "Azul"), (4, "Azul"), (9, None)], "id long, nombre string"
    )
    df = spark.createDataFrame([("Azul",), ("azul",), (None,), (None,)], "color string")
    join_keys = {"color": "nombre"}
    resolved = collect_sorted_rows(resolve_key(df, colors_df, join_keys, "id"))
    assert resolved == [(None, None), (None, None), ("Azul", 4), ("azul", None)]
    assert collect_sorted_rows(find_unmatched_keys(df, colors_df, join_keys)) == [
        (None, 2),
        ("azul", 1),
    ]


def test_periods_have_inclusive_bounds_and_may_be_open_ended(spark):
    jan_1, jan_2, jan_3 = (date(2025, 1, day) for day in (1, 2, 3))
    period_rows = [
        (1, jan_1, jan_2),
        (2, jan_2, date.max),
        (3, jan_3, jan_1),
        (4, jan_1, None),
    ]
    periods = PeriodIndex(
        spark.createDataFrame(period_rows, "id int, since date, till date"),
        "since",
        "till",
    )
    days_df = spark.createDataFrame([(jan_1,), (jan_2,), (jan_3,), (None,)], "day date")
    matches = [(jan_1, 1), (jan_2, 1), (jan_2, 2), (jan_3, 2)]
    assert collect_sorted_rows(periods.join(days_df, "day"), "day", "id") == matches
    collected = collect_sorted_rows(
        periods.collect_into(days_df, "day", "all"), "day", "all.id"
    )
    assert collected == [(None, []), (jan_1, [1]), (jan_2, [1, 2]), (jan_3, [2])]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = Random(3).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 501),
    ]
    edges_df = spark.createDataFrame([*edges, (501, 500), (700, 700)], "a long, b long")
    components = [chain, [999, *range(200, 400)], [500, 501]]
    expected = sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )
    assert (
        collect_sorted_rows(connected_components(edges_df), "node", "lowest", "size")
        == expected
    )


def test_one_edit_matches_are_complete_and_deduplicated(spark):
    alphabet = "aÑ😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    vocabulary = {"", *Random(4).sample(texts, 50)}
    probes = sorted(set(texts) - vocabulary)

    def find_neighbours(probe: str) -> set[str]:
        edits = product(range(len(probe) + 1), ["", *alphabet], (0, 1))
        return vocabulary & {
            probe[:i] + char + probe[i + deleted :] for i, char, deleted in edits
        }

    dfs = (
        spark.createDataFrame(zip(words), "text string")
        for words in (probes, [*vocabulary] * 2)
    )
    expected = [
        (probe, len(matches), min(matches))
        for probe in probes
        if (matches := find_neighbours(probe))
    ]
    assert collect_sorted_rows(find_one_edit_matches(*dfs, "text")) == expected


def test_itemsets_respect_max_size_in_large_identical_baskets(spark):
    rng = Random(5)
    baskets = [range(22)] * 3 + [
        rng.choices(range(15, 28), k=rng.randrange(7)) for _ in range(60)
    ]
    basket_items = [(i, item) for i, basket in enumerate(baskets) for item in basket]
    counts = Counter(
        items
        for basket in baskets
        for n in (2, 3, 4)
        for items in combinations(sorted({*basket}), n)
    )
    result = frequent_itemsets(
        spark.createDataFrame(basket_items, "basket int, item long"), 3, 4
    )
    assert collect_sorted_rows(result) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 3
    )


def test_explode_range_is_complete_across_block_boundaries(spark):
    df = spark.createDataFrame([(0,), (1,), (4096,), (9000,)], "n int")
    expected = [(n, i) for n in (1, 4096, 9000) for i in range(1, n + 1)]
    assert collect_sorted_rows(explode_range(df, F.col("n"), "at")) == expected


def test_violations_are_reported_for_every_constraint_type(spark):
    rows = [
        (1, 1, 1, 1, "A", None),
        (2, 7, 1, None, "A", -1),
        (3, 1, 1, 1, "S" * 51, 0),
    ]
    parent_dfs = dict.fromkeys(stored.VARIANTS.parents, spark.range(2))
    variants_df = spark.createDataFrame(rows, stored.VARIANTS.schema)
    assert collect_sorted_rows(
        find_all_violations(variants_df, stored.VARIANTS, parent_dfs)
    ) == [
        (1, "repeated:sku"),
        (2, "invalid:stock_minimo"),
        (2, "missing:color_id"),
        (2, "unknown:producto_id"),
        (3, "oversized:sku"),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    now = datetime(2025, 3, 9, 2, 30)
    table = stored.PURCHASE_HEADERS
    id_only_df = spark.range(1)
    assert collect_sorted_rows(apply_defaults(id_only_df, table, now)) == [
        (0, None, None, now.date(), "Pendiente", 0)
    ]
    explicit_null_df = id_only_df.withColumn(
        "estado_pedido", F.lit(None).cast("string")
    )
    assert apply_defaults(explicit_null_df, table, now).first().estado_pedido is None
    assert apply_defaults(id_only_df, stored.CUSTOMERS, now).first().fecha_alta == now


@pytest.mark.parametrize(
    "field", [Field("sku", ID), Field("season_id", ID, required=True)]
)
def test_added_column_must_be_new_and_nullable(field):
    with pytest.raises(ValueError):
        add_column(stored.VARIANTS, field)
