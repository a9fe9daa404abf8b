"""Test that sampling is valid, unbiased and reproducible, and estimates are within tolerance."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import collect_sorted_rows, fetch_sql_rows
from trastienda.plans.reports import estimates
from trastienda.plans.retail.catalogue import sample_variants_per_product
from trastienda.plans.retail.promotions import (
    apply_promotions,
    split_customers_weighted,
)
from trastienda.plans.retail.staff import assign_sellers
from trastienda.plans.statements import load_sql

SAMPLING_QUERIES = [
    assign_sellers,
    apply_promotions,
    sample_variants_per_product,
    split_customers_weighted,
]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_matches_distribution(observed: Counter, expected: Counter) -> None:
    for key in observed | expected:
        assert abs(observed[key] - expected[key]) <= 5 * math.sqrt(expected[key]) + 5


@pytest.mark.parametrize("query", SAMPLING_QUERIES)
def test_sampling_depends_on_seed_not_row_order(spark, small_dir, tmp_path, query):
    for path in Path(small_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_table(path)[::-1], tmp_path / path.name, row_group_size=50
        )
    baseline = collect_sorted_rows(query(spark, small_dir))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == baseline
    assert collect_sorted_rows(query(spark, small_dir, seed=7)) != baseline


def test_sellers_are_sampled_uniformly_from_eligible_staff(spark, data_dir):
    eligible = {
        sale: ids
        for sale, _, ids, _ in fetch_sql_rows(data_dir, load_sql("eligible_staff"))
    }
    assignments = collect_sorted_rows(assign_sellers(spark, data_dir))
    assert [sale for sale, *_ in assignments] == sorted(eligible)
    expected = Counter()
    for sale, count, seller in assignments:
        assert seller in eligible[sale] and count == len(eligible[sale])
        expected.update(dict.fromkeys(eligible[sale], 1 / count))
    assert_matches_distribution(Counter(seller for *_, seller in assignments), expected)


def test_applies_one_active_promotion_to_20_percent_of_eligible_lines(spark, data_dir):
    lines = fetch_sql_rows(
        data_dir,
        """
        SELECT l.id, precio_lista, (
            SELECT list(c) FROM catalogos c WHERE tabla = 'promociones'
            AND valor_descuento IS NOT NULL AND fecha_hora::DATE BETWEEN fecha_inicio AND fecha_fin
        )
        FROM ventas_detalle l JOIN ventas_cabecera h ON h.id = venta_id
        JOIN variantes v ON v.id = variante_id JOIN productos p ON p.id = producto_id ORDER BY 1
        """,
    )
    result = collect_sorted_rows(apply_promotions(spark, data_dir))
    expected = Counter()
    for row, (line_id, price, active_promotions) in zip(result, lines, strict=True):
        prices = {None: price}
        for promotion in active_promotions or []:
            discount = promotion["valor_descuento"]
            is_percentage = promotion["tipo_descuento"] == "Porcentaje"
            discounted_price = (
                price * (1 - discount / 100)
                if is_percentage
                else max(price - discount, Decimal(0))
            )
            prices[promotion["id"]] = discounted_price.quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            expected.update(
                dict.fromkeys([promotion["id"], "any"], 0.2 / len(active_promotions))
            )
        assert row == (line_id, price, len(prices) - 1, row[3], prices[row[3]])
    assert_matches_distribution(
        Counter(key for row in result if row[3] for key in (row[3], "any")), expected
    )


def test_variant_sampling_is_unbiased(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir, "SELECT producto_id, list(id) FROM variantes GROUP BY 1"
    )
    sample = collect_sorted_rows(sample_variants_per_product(spark, data_dir))
    observed, expected = Counter(), Counter()
    for product, ids in groups:
        sampled_rows, sample_size = [
            row[1:] for row in sample if row[0] == product
        ], min(3, len(ids))
        sampled_ids = {variant for *_, variant in sampled_rows}
        assert [row[:2] for row in sampled_rows] == [
            (n, len(ids)) for n in range(1, sample_size + 1)
        ]
        assert len(sampled_ids & set(ids)) == sample_size
        observed.update(lowest=min(ids) in sampled_ids, highest=max(ids) in sampled_ids)
        expected.update(lowest=sample_size / len(ids), highest=sample_size / len(ids))
    assert_matches_distribution(observed, expected)


def test_customer_split_matches_weights_in_both_halves(spark, large_dir):
    weights = {"a": 1, "never": 0, "b": 3}
    labels = [
        label
        for _, label in collect_sorted_rows(
            split_customers_weighted(spark, large_dir, weights)
        )
    ]
    assert set(labels) == {"a", "b"}
    for half in (labels[: len(labels) // 2], labels[len(labels) // 2 :]):
        assert_matches_distribution(
            Counter(half), Counter(a=len(half) / 4, b=len(half) * 3 / 4)
        )


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "large_dir", "empty_dir"], indirect=True
)
class TestEstimates:
    def test_distinct_buyers(self, spark, data_dir):
        exact = fetch_sql_rows(
            data_dir,
            """
            SELECT sucursal_id, date_trunc('month', fecha_hora)::DATE AS m, count(*) AS n,
                count(DISTINCT cliente_id)
            FROM ventas_cabecera WHERE fecha_hora IS NOT NULL
            GROUP BY CUBE (sucursal_id, m) HAVING n > 0 ORDER BY ALL NULLS FIRST
            """,
        )
        estimated = collect_sorted_rows(
            estimates.approx_distinct_buyers(spark, data_dir)
        )
        for actual, expected in zip(estimated, exact, strict=True):
            assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
                expected[3], rel=0.05, abs=2
            )

    def test_ticket_quantiles(self, spark, data_dir):
        groups = fetch_sql_rows(
            data_dir,
            """
            SELECT sucursal_id, metodo_pago_id, count(*), list(total_venta ORDER BY total_venta)
            FROM ventas_cabecera GROUP BY ALL ORDER BY ALL
            """,
        )
        estimated = collect_sorted_rows(
            estimates.approx_ticket_quantiles(spark, data_dir)
        )
        for actual, (*group_key, count, values) in zip(estimated, groups, strict=True):
            assert actual[:3] == (*group_key, count)
            for probability, quantile in zip((0.5, 0.9, 0.99), actual[3:]):
                ranks = [
                    rank
                    for rank, value in enumerate(values, start=1)
                    if value == quantile
                ]
                assert (
                    min(abs(rank - probability * count) for rank in ranks)
                    <= 0.005 * count + 1
                )

    def test_frequent_skus(self, spark, data_dir):
        pos_lines_sql = load_sql("screened_till_lines")
        exact = dict(
            fetch_sql_rows(
                data_dir,
                f"SELECT normal_sku, count(normal_sku) FROM ({pos_lines_sql}) GROUP BY 1",
            )
        )
        total = sum(exact.values())
        estimated = collect_sorted_rows(estimates.approx_frequent_skus(spark, data_dir))
        frequent_skus = {sku for sku, n in exact.items() if n >= 0.002 * total}
        assert frequent_skus <= {row[0] for row in estimated}
        for sku, estimate, reported_total in estimated:
            assert reported_total == total and exact[sku] >= 0.001 * total
            assert abs(estimate - exact[sku]) <= 0.001 * total
