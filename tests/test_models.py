"""Test the models on held-out sales and handcrafted cases. All personal data is synthetic."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support.comparing import (
    open_duckdb,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.support.shop import LOOKUP_ENTRIES
from trastienda.plans.models import recommendations
from trastienda.plans.models.anomalies import flag_unusual_tickets
from trastienda.plans.models.demand import forecast_category_demand
from trastienda.plans.models.recommendations import recommend_products
from trastienda.plans.models.repurchase import (
    build_customer_features,
    predict_repurchase,
    score_repurchase,
)
from trastienda.plans.models.segments import SegmentModel, segment_customers
from trastienda.plans.quality.identities import match_duplicate_customers
from trastienda.schemas.stored import SALE_HEADERS
from trastienda.sources.tables import Tables

SALES_SQL = """
    SELECT cliente_id AS customer, producto_id AS product, categoria_id AS category,
        fecha_hora AS sold_at, cantidad::BIGINT AS units
    FROM ventas_detalle JOIN ventas_cabecera h ON h.id = venta_id
    JOIN variantes v ON v.id = variante_id LEFT JOIN productos p ON p.id = producto_id
    WHERE fecha_hora IS NOT NULL
"""


@pytest.mark.parametrize(
    "model",
    [
        flag_unusual_tickets,
        forecast_category_demand,
        match_duplicate_customers,
        predict_repurchase,
        recommend_products,
        segment_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (forecast_category_demand, "2024-11-04", "actual_units"),
        (predict_repurchase, "2024-10-01", "bought_again"),
        (recommend_products, "2024-10-01", ""),
    ],
)
def test_no_data_leakage_from_holdout(
    spark, awkward_dir, tmp_path, model, cutoff, outcome
):
    cutoff_filters = {"ventas_cabecera": f"fecha_hora < '{cutoff}'"}
    with open_duckdb(awkward_dir) as conn:
        for table_name in (
            "ventas_cabecera",
            "ventas_detalle",
            "variantes",
            "productos",
        ):
            relation = conn.table(table_name).filter(
                cutoff_filters.get(table_name, "true")
            )
            relation.write_parquet(str(tmp_path / f"{table_name}.parquet"))
    predictions = collect_sorted_rows(model(spark, awkward_dir).drop(outcome))
    assert predictions and predictions == collect_sorted_rows(
        model(spark, str(tmp_path)).drop(outcome)
    )


@pytest.mark.parametrize(
    ("folder", "allowed"), [("medium_dir", 1.2), ("large_dir", 0.8)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    train = (
        run_sql(data_dir, f"{SALES_SQL} AND sold_at < '2024-11-04'")
        .to_pandas()
        .dropna()
    )
    num_weeks = np.ceil(
        (pd.Timestamp("2024-11-04") - train.sold_at.min().normalize()).days / 7
    )
    result = forecast_category_demand(spark, data_dir).toPandas()
    baseline = result.category_id.map(train.groupby("category").units.sum() / num_weeks)
    errors = [
        (pred - result.actual_units).abs().sum()
        for pred in (result.forecast_units, baseline)
    ]
    assert len(result) == 8 * train.category.nunique()
    assert errors[0] <= allowed * errors[1]

    holdout_sql = (
        f"FROM ({SALES_SQL} AND sold_at >= '2024-11-04' AND sold_at < '2024-12-30')"
    )
    sales = fetch_sql_rows(
        data_dir,
        f"SELECT category, date_trunc('week', sold_at)::DATE, units {holdout_sql}",
    )
    weekly_units = Counter()
    for category, week, units in sales:
        weekly_units[category, week] += units
    assert [
        weekly_units[key] for key in zip(result.category_id, result.week_start)
    ] == list(result.actual_units)


def test_forecast_falls_back_to_recent_mean_for_short_history(spark, shop):
    headers = [{"fecha_hora": "2024-10-21"}, {"fecha_hora": "2024-11-03 23:59:59"}]
    data_dir = shop(
        ventas_cabecera=headers, ventas_detalle=[{}, {"venta_id": 2, "cantidad": 5}]
    )
    assert (
        collect_sorted_rows(forecast_category_demand(spark, data_dir), "forecast_units")
        == [(3.0,)] * 8
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_segments_are_compact_and_reproducible(spark, request, tmp_path, folder):
    model_path = str(tmp_path / "model")
    result = segment_customers(spark, request.getfixturevalue(folder), model_path)
    customers = result.toPandas()
    features = np.log1p(
        customers[["recency_days", "frequency", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()

    reassigned_df = SegmentModel.load(spark, model_path).assign(result.drop("segment"))
    assert collect_sorted_rows(reassigned_df, *result.columns) == collect_sorted_rows(
        result
    )
    assert collect_sorted_rows(
        segment_customers(spark, request.getfixturevalue(folder))
    ) == collect_sorted_rows(result)


@pytest.mark.parametrize("cents", [[0, 0], [0, 1, 1], [0, 1, 2, 3]])
def test_near_identical_customers_get_one_segment_per_distinct_spend(
    spark, shop, cents
):
    spends = [0, *(1000 + cent / 100 for cent in cents)]
    headers = [
        {"cliente_id": i, "total_venta": spend} for i, spend in enumerate(spends)
    ]
    pairs = set(
        collect_sorted_rows(
            segment_customers(spark, shop(ventas_cabecera=headers)), "spend", "segment"
        )
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(spends))
    assert all(0 <= segment < 5 for _, segment in pairs)


def test_repurchase_model_meets_auc_and_calibration_thresholds(
    spark, medium_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    result = predict_repurchase(spark, medium_dir, model_path)
    customers = result.toPandas()
    repurchases = customers.bought_again.sum()
    num_churned = (~customers.bought_again).sum()
    rank_sum = customers.probability.rank()[customers.bought_again].sum()
    assert (rank_sum - repurchases * (repurchases + 1) / 2) / (
        repurchases * num_churned
    ) >= 0.70
    assert customers.probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.10
    )

    features_df = build_customer_features(
        Tables(spark, medium_dir).read(SALE_HEADERS), date(2024, 10, 1), 90
    )
    repurchases = score_repurchase(
        LogisticRegressionModel.load(model_path), features_df
    )
    assert collect_sorted_rows(repurchases) == collect_sorted_rows(result)


def test_repurchase_probability_defaults_to_half_without_history(spark, shop):
    next_sale = {1: "2024-12-29 23:59:59", 2: "2024-12-30", 3: "2024-10-01"}
    headers = [
        {"cliente_id": i, "fecha_hora": ts}
        for i in next_sale
        for ts in ("2024-09-30", next_sale[i])
    ]
    result = collect_sorted_rows(
        predict_repurchase(spark, shop(ventas_cabecera=headers))
    )
    assert result == [(1, 1, True, 0.5), (2, 1, False, 0.5), (3, 1, True, 0.5)]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, monkeypatch, folder):
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_ROWS", 5)
    data_dir = request.getfixturevalue(folder)
    sales = run_sql(data_dir, SALES_SQL).to_pandas()
    train = sales[sales.sold_at < "2024-10-01"]
    holdout = sales[sales.sold_at >= "2024-10-01"]
    line_counts = pd.crosstab(train.customer, train["product"])
    purchase_matrix = line_counts > 0
    buyer_counts = purchase_matrix.sum()
    favourites = line_counts.apply(
        lambda row: max(zip(row, buyer_counts, line_counts.columns))[-1], axis=1
    )
    co_purchases = purchase_matrix & (
        line_counts.columns.to_numpy() != favourites.to_numpy()[:, None]
    )
    weights = (
        co_purchases.groupby(favourites).sum() + 300 * buyer_counts / buyer_counts.sum()
    )
    scores = weights.div(weights.sum(axis=1), axis=0)

    recs = recommend_products(spark, data_dir).toPandas().sort_values("place")
    hits = baseline_hits = 0
    for customer, is_purchased in purchase_matrix.iterrows():
        customer_recs = recs[recs.customer_id == customer]
        candidate_scores = scores.loc[favourites[customer]][~is_purchased]
        assert list(customer_recs.score) == pytest.approx(
            list(candidate_scores.nlargest(10))
        )
        assert list(customer_recs.score) == pytest.approx(
            list(candidate_scores[customer_recs.product_id])
        )
        assert list(customer_recs.place) == list(
            range(1, customer_recs.product_id.nunique() + 1)
        )
        relevant_ids = set(holdout[holdout.customer == customer]["product"])
        hits += len(relevant_ids & set(customer_recs.product_id))
        baseline_hits += len(
            relevant_ids & set(buyer_counts[~is_purchased].nlargest(10).index)
        )
    assert hits >= 0.8 * baseline_hits


def test_injected_anomalies_are_flagged_with_expected_reason(spark, shop):
    anomalies = {
        "price": {"precio_unitario_cobrado": 1000},
        "quantity": {"cantidad": 80},
        "hour": {"fecha_hora": "2025-03-01 03:00:00"},
        "seller": {"sucursal": "Sur"},
    }
    normal_rows = [
        {},
        {"precio_unitario_cobrado": 9, "cantidad": 2},
        {"sku_variante": "new"},
    ]
    normal_rows.append({"empleado_id": 77, "sucursal": "Sur"})
    tickets = [
        {"ticket_nro": i, **row}
        for i, row in enumerate([*anomalies.values(), *normal_rows])
    ]
    history = [
        {"precio_unitario_cobrado": 9 + i % 3, "cantidad": 1 + i % 2} for i in range(99)
    ]
    lookup_entries = [
        *LOOKUP_ENTRIES,
        {"tabla": "sucursales", "id": 2, "nombre": "Sur"},
        {"tabla": "sucursales", "id": 3, "nombre": "Centro"},
        {"tabla": "empleados", "id": 77, "fecha_ingreso": "2025-01-01"},
    ]
    headers = (
        [{}] * 99 + [{"empleado_id": 77}] * 9 + [{"empleado_id": 2, "sucursal_id": 2}]
    )
    data_dir = shop(
        ventas_raw=tickets,
        ventas_cabecera=headers,
        ventas_detalle=history,
        catalogos=lookup_entries,
    )
    result = collect_sorted_rows(
        flag_unusual_tickets(spark, data_dir), "ticket_nro", "flagged", "reasons"
    )
    expected = [(True, [reason]) for reason in anomalies] + [(False, [])] * len(
        normal_rows
    )
    assert [row[1:] for row in result] == expected


def test_matches_duplicate_customers_without_false_positives(spark, shop):
    person = {"nombre": "Íñigo", "apellido": "D'Ors", "dni": "12345678"}
    birth_date = {"fecha_nacimiento": "1980-01-02"}
    email = {"email": "dors@a.test"}
    duplicates = [
        {**person, "dni": "12345679"},
        {**person, "dni": "12354678", "nombre": "INIGO "},
        {**person, "dni": "1234568", "nombre": "Dors", "apellido": "Iñigo"},
        {**person, "dni": "s/d", **birth_date},
        {**person, "dni": "12.345.678", "nombre": "Iñaki", **email},
    ]
    same_name = {**person, "dni": "55500011"}
    relative = {"apellido": "D'Ors", "dni": "777", **email}
    same_dni = {"nombre": "Eva", "dni": person["dni"]}
    shared_email_rows = [
        {"dni": f"{i}" * 3, "email": "no@tienda.test"} for i in range(20, 32)
    ]
    data_dir = shop(
        clientes=[{**person, **birth_date, **email}],
        clientes_raw=[*duplicates, same_name, relative, same_dni, *shared_email_rows],
    )
    matches_df = match_duplicate_customers(spark, data_dir)
    records = [
        ("clientes", 1),
        *(("clientes_raw", seq) for seq in range(1, len(duplicates) + 1)),
    ]
    assert collect_sorted_rows(
        matches_df, "source", "record_id", "person_source", "person_id"
    ) == [(*record, "clientes", 1) for record in records]
