"""Test the measures on hand-checked sales, covering gap years, leap days, nulls and filter overrides."""

from datetime import date

import pytest

from deedmart.measures.base import BASE_MEASURES, measure
from deedmart.measures.comparisons import (
    all_measures,
    base_100_index,
    house_share,
    territory_gap,
    year_over_year,
)
from deedmart.measures.selections import (
    filtered_base_measures,
    filtered_comparison_measures,
)
from deedmart.measures.site import build_site_cube
from deedmart.session import create_local_dataframe
from tests.builders import BOUNDARY_LINES, collect_as_dict, build_star_schema

YEARS = range(2021, 2025)


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(spark, BOUNDARY_LINES)


@pytest.fixture(scope="module")
def sales(star):
    dimension_cols = (
        "date_key",
        "annee",
        "mois",
        "commune_key",
        "code_departement",
        "type_bien_key",
        "libelle",
    )
    return star.sales(*dimension_cols, "valeur_fonciere", "surface_bati", "prix_m2")


def test_base_measures_over_all_sales(sales):
    assert list(measure(sales, [], *BASE_MEASURES).first()) == pytest.approx(
        [6, 1004000.5, 180000, 2600.005, 75, None]
    )


def test_median_below_min_sales_is_masked_without_dropping_row(sales):
    masked_df = measure(sales, ["commune_key"], "reliable_prix_m2", min_sales=3)
    assert collect_as_dict(masked_df, "commune_key", "reliable_prix_m2") == {
        "01001": 2200,
        "01002": None,
        "2A003": None,
    }


def test_yoy_change_does_not_skip_years_without_sales(sales):
    changes = collect_as_dict(
        year_over_year(sales, ["annee"], YEARS), "annee", "yoy_change"
    )
    assert changes == pytest.approx(
        {2021: None, 2022: 1250 / 2500.005 - 1, 2023: -1, 2024: None}
    )


def test_prior_year_without_date_filter_covers_all_but_last_year(sales):
    assert year_over_year(sales, [], YEARS).first().prior_prix_m2 == 2100


def test_prior_year_includes_leap_day_at_month_grain_but_not_day_grain(sales):
    extended_years = range(2021, 2026)
    february_filter = {"annee": 2025, "mois": 2}
    assert (
        year_over_year(sales, [], extended_years, february_filter).first().prior_prix_m2
        == 20000
    )
    daily_df = year_over_year(sales, ["date_key"], extended_years, {"annee": 2025})
    assert collect_as_dict(daily_df, "date_key", "prior_prix_m2") == {
        date(2025, 7, 14): 4000
    }


def test_index_baseline_overrides_only_date_filters(sales):
    house_index_df = base_100_index(
        sales, ["annee"], {"annee": 2022, "mois": [3, 6], "libelle": "Maison"}
    )
    assert collect_as_dict(house_index_df, "annee", "index_100") == {2022: 62.5}
    assert set(
        collect_as_dict(
            base_100_index(sales, ["annee"], base_year=2020), "annee", "index_100"
        ).values()
    ) == {None}


def test_house_share_overrides_only_label_filter(sales):
    def collect_shares(group_col, filters=None):
        return collect_as_dict(
            house_share(sales, [group_col], filters), group_col, "house_share"
        )

    assert collect_shares("commune_key") == {
        "01001": 2 / 3,
        "01002": 1 / 2,
        "2A003": None,
    }
    assert collect_shares("libelle", {"commune_key": "01001"}) == {
        "Maison": 1,
        "Appartement": 2,
    }
    assert collect_shares("type_bien_key", {"commune_key": "01001"}) == {
        "Maison": 1,
        "Appartement": None,
    }


def test_territory_gap_with_overall_and_department_baselines(star, sales):
    overall_gap_df = territory_gap(
        sales, ["commune_key"], cells=star.communes.select("commune_key")
    )
    medians = {"01001": 2200, "01002": 2150, "2A003": 20000, "01004": 0}
    assert collect_as_dict(overall_gap_df, "commune_key", "gap") == pytest.approx(
        {k: v / 2600.005 - 1 for k, v in medians.items()}
    )
    group_cols = ["commune_key", "code_departement"]
    department_gap_df = territory_gap(
        sales,
        group_cols,
        {"commune_key": ("01002", "2A003")},
        within=["code_departement"],
    )
    assert collect_as_dict(department_gap_df, "commune_key", "baseline_prix_m2") == {
        "01002": 2200,
        "2A003": 20000,
    }


def test_all_measures_with_filters(star):
    actual = all_measures(star, filters={"annee": 2022, "nom_commune": "Alpha"}).first()
    assert list(actual) == pytest.approx(
        [
            1,
            264000,
            264000,
            2200,
            120,
            None,
            2500.005,
            2200 / 2500.005 - 1,
            220000 / 2500.005,
            1,
            2200 / 1250 - 1,
        ]
    )


def test_department_year_without_sales_reports_minus_100_percent(star):
    rows = all_measures(star, ["code_departement", "annee"]).collect()
    cells = {
        row[:2]: (row.sale_count, row.yoy_change, row.territory_gap) for row in rows
    }
    assert cells.keys() == {
        (department, year) for department in ("01", "2A") for year in YEARS
    }
    assert cells["01", 2023] == (None, -1, None)
    assert cells["2A", 2022] == (None, None, -1)
    assert cells["2A", 2024] == (1, None, pytest.approx(20000 / 12000 - 1))


def test_cells_are_restricted_by_filters_on_same_dimension(star):
    measures_df = all_measures(
        star, ["nom_commune", "libelle"], {"code_departement": "01", "annee": 2024}
    )
    gaps = {row[:2]: row.territory_gap for row in measures_df.collect()}
    assert {name: gaps[name, "Appartement"] for name, _ in gaps} == {
        "Alpha": -1,
        "Beta": -2 / 3,
        "Gamma": -1,
    }
    assert len(gaps) == 6


def test_measures_for_saved_filters(spark, star):
    partial_schema = "filter_id bigint, annee int, trimestre int, mois int, code_departement string, code_commune string"
    rows = [
        (1, None, None, None, None, None, None, None),
        (2, 2022, 1, None, "01", None, "Maison", None),
        (3, 2023, None, None, None, "01002", None, None),
        (4, 2021, 2, 3, None, None, None, None),
    ]
    filters_df = create_local_dataframe(
        spark, rows, f"{partial_schema}, libelle string, nombre_pieces int"
    )
    base_measures = {
        row[0]: row[1:] for row in filtered_base_measures(star, filters_df).collect()
    }
    assert base_measures[1] == pytest.approx((6, 1004000.5, 180000, 2600.005, 75, None))
    assert (base_measures[2], base_measures[3], base_measures[4]) == (
        (1, 264000, 264000, 2200, 120, None),
        (None,) * 6,
        (None,) * 6,
    )

    comparisons = {
        row[0]: row[1:]
        for row in filtered_comparison_measures(star, filters_df).collect()
    }
    assert comparisons[1] == pytest.approx(
        (2100, 2600.005 / 2100 - 1, 260000.5 / 2500.005, 0.5, 0)
    )
    assert comparisons[2] == pytest.approx((2000, 0.1, 110, 1, 0))
    assert (comparisons[3], comparisons[4]) == (
        (300, -1, None, None, None),
        (None,) * 5,
    )


def test_site_cube_contains_every_dimension_combination(star):
    cells = {row[:4]: row[4:] for row in build_site_cube(star).collect()}
    assert len(cells) == (1 + 2 + 4) * (1 + 4) * (1 + 2)
    assert cells[None, None, None, None][6:] == pytest.approx(
        (2100, 2600.005 / 2100 - 1, 260000.5 / 2500.005, 0.5, 0)
    )
    assert cells[None, "01001", 2022, "Maison"] == pytest.approx(
        (1, 264000, 264000, 2200, 120, None, 2000, 0.1, 110, 1, 2200 / 1250 - 1)
    )
    assert cells["01", None, 2023, None] == (*[None] * 6, 1250, -1, None, None, None)
    assert cells[None, "01004", 2021, None] == (*[None] * 10, -1)
