"""Test the ML models against dense least squares, synthetic ground truth and held-out sales."""

import random

import numpy as np
import pandas as pd
import pytest

from deedmart.definitions import sql_definition
from deedmart.learning import queries
from deedmart.learning.bounds import adaptive_price_bounds
from deedmart.learning.bundles import split_bundled_prices
from deedmart.learning.forecast import forecast_monthly_sales
from deedmart.learning.indices import hedonic_price_index, repeat_sales_index
from deedmart.learning.segments import PROFILE_FEATURES, segment_communes
from deedmart.learning.valuation import score_latest_year
from deedmart.reports.links import repeat_sales
from deedmart.session import create_local_dataframe
from deedmart.storage.table import Table
from tests.builders import (
    to_multiset,
    collect_as_dict,
    line,
    make_raw_df,
    build_star_schema,
)
from tests.comparison import run_sql


def run_reference_sql(name, data_dir):
    return run_sql(sql_definition(name), data_dir).to_pandas()


def fit_dense_index(year_dummies: pd.DataFrame, covariates: list, target) -> dict:
    """Fit a dense least-squares regression and return the index for each year (2021 = 100)."""
    coefficients = np.linalg.lstsq(
        np.column_stack([year_dummies, *covariates]).astype(float), target
    )[0]
    year_effects = dict(zip(year_dummies.columns, coefficients, strict=False))
    return {
        year: 100 * np.exp(effect - year_effects[2021])
        for year, effect in year_effects.items()
    }


def test_repeat_sales_index_matches_dense_regression(spark, data_dir):
    index_df = queries.repeat_sales_index(spark, data_dir)
    for property_type, pairs in run_reference_sql("repeat_sales", data_dir).groupby(
        "type_bien_key"
    ):
        purchase_dummies, resale_dummies = (
            pd.get_dummies(pd.to_datetime(pairs[date_col]).dt.year) * 1
            for date_col in ("previous_date", "date_key")
        )
        year_dummies = resale_dummies.sub(purchase_dummies, fill_value=0)
        type_index_df = index_df.where(index_df.type_bien_key == property_type)
        assert collect_as_dict(type_index_df, "annee", "index_100") == pytest.approx(
            fit_dense_index(year_dummies, [], np.log(pairs.price_ratio))
        )
        assert (
            collect_as_dict(type_index_df, "annee", "pair_count")
            == year_dummies.abs().sum().to_dict()
        )


def test_indices_are_null_for_years_disconnected_from_base_year(spark):
    sales = [
        ("01001", 2021, "100000"),
        ("01001", 2022, "110000"),
        ("01002", 2023, "90000"),
        ("01002", 2024, "95000"),
    ]
    lines = [
        line(str(year), price, day=f"{year}-01-01", commune=code, id_parcelle=code)
        for code, year, price in sales
    ]
    expected = pytest.approx({2021: 100, 2022: 110, 2023: None, 2024: None})
    assert (
        collect_as_dict(
            hedonic_price_index(build_star_schema(spark, lines)), "annee", "index_100"
        )
        == expected
    )
    assert (
        collect_as_dict(
            repeat_sales_index(repeat_sales(make_raw_df(spark, lines))),
            "annee",
            "index_100",
        )
        == expected
    )


def test_sigma_clipping_keeps_equal_prices_and_three_sigma_boundary(
    spark, either_scale
):
    def make_commune_lines(commune, num_equal_prices):
        prices = ["123456"] * num_equal_prices + ["1"]
        return [
            line(f"{commune}-{i}", price, commune=commune)
            for i, price in enumerate(prices)
        ]

    bounds_df = adaptive_price_bounds(
        build_star_schema(
            spark, make_commune_lines("01001", 9) + make_commune_lines("02001", 30)
        ).lines
    )
    assert set(to_multiset(bounds_df, "code_departement", "candidates", "kept")) == {
        ("01", 10, 10),
        ("02", 31, 30),
    }
    assert collect_as_dict(bounds_df, "code_departement", "rounds") == {
        "01": 0,
        "02": 1,
    }


def test_valuation_avoids_target_leakage_and_handles_unseen_communes(spark):
    def estimate_prices(training_lines, price):
        scoring_lines = [
            line(str(code), price, day="2022-01-01", commune=code)
            for code in ("01001", "unseen", None)
        ]
        return collect_as_dict(
            score_latest_year(build_star_schema(spark, training_lines + scoring_lines)),
            "id_mutation",
            "estimated_price",
        )

    training_lines = [
        line("a", "100000", surface_terrain="-1"),
        line("b", "300000", "120", commune="02001"),
    ]
    estimates = estimate_prices(training_lines, "50000")
    assert len(estimates) == 3 and all(
        50_000 < price < 400_000 for price in estimates.values()
    )
    assert estimate_prices(training_lines, "900000") == pytest.approx(estimates)
    assert estimate_prices([], "50000") == dict.fromkeys(estimates)


def test_bundle_allocation_uses_values_learned_from_single_sales(spark):
    def true_price(area, outbuildings=0):
        return 6000 * area**0.8 * (1 + outbuildings) ** 0.1

    def make_transfer(transfer_id, price, *premises):
        return [
            line(transfer_id, str(price), str(area), kind=property_type, **overrides)
            for property_type, area, overrides in premises
        ]

    rng = random.Random(5)
    garage = ("Dépendance", 0, {})
    small = ("Appartement", 30, {})
    large = ("Appartement", 120, {})
    lines = []
    for i in range(60):
        area, num_garages = rng.randrange(20, 150), rng.randrange(3)
        lines += make_transfer(
            f"single {i}",
            true_price(area, num_garages),
            ("Appartement", area, {}),
            *[garage] * num_garages,
        )
    lines += make_transfer(
        "block", 2 * true_price(30) + true_price(120), small, small, large
    )
    lines += make_transfer("with garage", true_price(120, 1), large, garage)
    lines += make_transfer(
        "two land uses",
        true_price(30),
        *[("Appartement", 30, {"nature_culture": land_use}) for land_use in "ab"],
    )
    lines += make_transfer(
        "with shop", 500000, small, large, ("Local commercial", 80, {})
    )

    allocations = split_bundled_prices(make_raw_df(spark, lines)).toArrow().to_pandas()
    totals = allocations.groupby("id_mutation").agg(
        {"allocated_price": "sum", "transfer_price": "max"}
    )
    assert np.allclose(totals.allocated_price, totals.transfer_price)
    actual = allocations.fillna({"surface_bati": 0}).set_index(
        ["id_mutation", "surface_bati"]
    )
    for key, expected in {
        ("block", 30): (2, 2 * true_price(30)),
        ("block", 120): (1, true_price(120)),
        ("with garage", 0): (1, true_price(120, 1) - true_price(120)),
        ("two land uses", 30): (1, true_price(30)),
    }.items():
        assert (actual.units[key], actual.allocated_price[key]) == pytest.approx(
            expected
        )
    assert set(allocations[allocations.recovered].id_mutation) == {
        "block",
        "two land uses",
    }


def test_bundle_allocation_falls_back_to_area_without_training_data(spark):
    allocations_df = split_bundled_prices(
        make_raw_df(spark, [line("a", area="30"), line("a", area="70")])
    )
    assert collect_as_dict(
        allocations_df, "surface_bati", "allocated_price"
    ) == pytest.approx({30: 60000, 70: 140000})


def test_every_bundle_price_is_fully_allocated(spark, awkward_dir):
    transfers = run_reference_sql("collapse_to_sale", awkward_dir).query(
        "nature_mutation == 'Vente' and valeur_fonciere > 0"
    )
    allocations = queries.split_bundled_prices(spark, awkward_dir).toArrow().to_pandas()
    totals = allocations.groupby("id_mutation").allocated_price.sum()
    assert set(transfers.query("nb_locaux_batis > 1").id_mutation) <= set(totals.index)
    assert np.allclose(
        totals, transfers.set_index("id_mutation").valeur_fonciere[totals.index]
    )
    assert (allocations.allocated_price >= 0).all()


def test_every_commune_is_assigned_to_nearest_centroid(spark, data_dir):
    communes = (
        queries.commune_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("commune_key")
        .sort_index()
    )
    sales = run_reference_sql("fact_sales", data_dir).assign(
        house=lambda df: df.type_bien_key == "Maison"
    )
    profiles = sales.groupby("commune_key").agg(
        {"prix_m2": "median", "surface_bati": "median", "house": "mean"}
    )
    features = communes[list(PROFILE_FEATURES)]
    assert np.allclose(features, profiles[sales.groupby("commune_key").size() >= 30])

    scaled_features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(communes.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.median_prix_m2.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[np.arange(len(scaled_features)), communes.segment - 1],
        distances.min(axis=1),
    )


@pytest.mark.parametrize(
    "prices", [[0.1] * 7, [3.0, 1.0, 2.0] * 5, [1.0] * 200 + [2.0, 2.000001, 900.0]]
)
def test_segment_count_is_limited_by_distinct_profiles(spark, prices):
    profiles_df = create_local_dataframe(
        spark,
        [(price, 0.1, 0.1) for price in prices],
        ", ".join(f"{feature} double" for feature in PROFILE_FEATURES),
    )
    expected = {(price, rank) for rank, price in enumerate(sorted(set(prices)), 1)}
    assert (
        set(to_multiset(segment_communes(profiles_df), "median_prix_m2", "segment"))
        == expected
    )


def test_forecast_captures_opposite_seasonality_without_backtest_leakage(spark):
    def run_backtest(extra_sales):
        sales = [
            (f"{year}-{month}-1", commune)
            for year in range(2021, 2025)
            for month in range(1, 13)
            for commune in ("01001", "02001")
            for _ in range(9 if month % 2 == int(commune[1]) % 2 else 1)
        ]
        lines = [
            line(str(i), day=day, commune=commune)
            for i, (day, commune) in enumerate(sales + extra_sales)
        ]
        backtest_df = forecast_monthly_sales(build_star_schema(spark, lines)).where(
            "is_backtest AND code_departement = '01'"
        )
        return collect_as_dict(backtest_df, "annee_mois", "forecast_sales")

    expected = {202407: 9, 202408: 1, 202409: 9, 202410: 1, 202411: 9, 202412: 1}
    assert run_backtest([]) == run_backtest([("2024-07-01", "01001")] * 50) == expected
