"""Test the reports on small sales datasets with hand-computed expected results."""

import math
import random
from datetime import UTC, date, datetime
from itertools import count

import pytest

from deedmart.models.commune_history import sales_with_commune_as_of
from deedmart.quality.audits import cleaning_funnel
from deedmart.quality.repair import repair_impact
from deedmart.reports import geography, overview, trends, typology
from deedmart.reports.decomposition import price_change_decomposition
from deedmart.reports.transfers import figures_as_of_each_load
from deedmart.session import create_local_dataframe
from tests.builders import (
    BOUNDARY_LINES,
    to_multiset,
    collect_as_dict,
    line,
    make_raw_df,
    build_star_schema,
)

APARTMENT = "Appartement"
_IDS = count()


def sales(num_sales, unit_price, **overrides):
    """Build `num_sales` source lines at the given price per square metre. The area defaults to 100."""
    price = unit_price * float(overrides.get("area", 100))
    return [line(str(next(_IDS)), str(price), **overrides) for _ in range(num_sales)]


@pytest.fixture(scope="module")
def communes(spark):
    """Build a star schema with tied prices: two same-name communes (30 and 20 sales), three others (29, 49, 50) and one unnamed."""
    commune_specs = {
        "01001": ("Twin", 30, 3000),
        "02001": ("Twin", 20, 3000),
        "03001": ("Tiny", 29, 9000),
        "04001": ("Small", 49, 8000),
        "05001": ("Able", 50, 3000),
        "06001": (None, 50, 3000),
    }
    lines = [
        sales(num_sales, price, commune=code, nom_commune=name)
        for code, (name, num_sales, price) in commune_specs.items()
    ]
    return build_star_schema(spark, sum(lines, []))


def test_top_communes_groups_by_name_requires_50_sales_and_breaks_ties_by_name(
    communes,
):
    ranked = geography.top_communes(communes).collect()
    assert ranked == [(1, "Able", 3000, 50), (2, "Twin", 3000, 50), (3, None, 3000, 50)]


def test_commune_extremes_groups_by_code_requires_30_sales_and_breaks_ties_by_code(
    communes,
):
    ranked = (
        geography.commune_extremes(communes, count=3)
        .orderBy("side", "position")
        .collect()
    )
    assert [row.commune_key for row in ranked] == [
        "01001",
        "05001",
        "06001",
        "04001",
        "01001",
        "05001",
    ]


def test_masked_departments_contribute_to_region_but_are_unranked(spark, communes):
    regions_df = create_local_dataframe(
        spark,
        [(f"0{n}", "R") for n in (1, 3, 4, 5)],
        "code_departement string, code_region string",
    )
    comparison_df = geography.region_comparison(communes, regions_df)
    assert collect_as_dict(comparison_df, "code_departement", "region_rank") == {
        "01": 2,
        "03": None,
        "04": 1,
        "05": 2,
    }
    assert collect_as_dict(comparison_df, "code_departement", "gap") == pytest.approx(
        {"01": 0, "03": None, "04": 5 / 3, "05": 0}
    )


def test_room_count_area_and_seasonality_reports(spark):
    star = build_star_schema(
        spark,
        sales(1, 1000, area="20", nombre_pieces_principales="0", day="2021-12-01")
        + sales(2, 2000, area="29.5", nombre_pieces_principales="3", day="2022-02-01")
        + sales(1, 5000, area="9.5", nombre_pieces_principales="3", day="2023-02-01")
        + sales(1, 4000, area="30", kind=APARTMENT, day="2021-02-01"),
    )
    rooms_df = typology.type_by_rooms(star)
    areas_df = typology.area_distribution(star)
    assert set(to_multiset(rooms_df)) == {
        (0, 1, 1000, 0, None),
        (3, 3, 2000, 0, None),
        (None, 0, None, 1, 4000),
    }
    assert set(to_multiset(areas_df)) == {
        ("Maison", 0, 1, 0.25),
        ("Maison", 20, 3, 0.75),
        (APARTMENT, 30, 1, 1),
    }
    assert overview.seasonality_by_type(star).collect() == [
        (1, "February", "Maison", 3, 2000),
        (2, "February", APARTMENT, 1, 4000),
        (3, "December", "Maison", 1, 1000),
    ]


def test_subtotals_use_sale_level_medians_and_are_distinct_from_null_groups(
    spark, either_scale
):
    star = build_star_schema(
        spark,
        sales(3, 1000) + sales(1, 5000, kind=APARTMENT) + sales(1, 9000, day=None),
    )
    totals_df = overview.measures_with_totals(star).filter(
        "all_departments AND all_types"
    )
    assert set(
        to_multiset(
            totals_df,
            "all_years",
            "annee",
            "sale_count",
            "total_price",
            "median_prix_m2",
        )
    ) == {
        (True, None, 5, 1_700_000, 1000),
        (False, 2021, 4, 800_000, 1000),
        (False, None, 1, 900_000, 9000),
    }


def test_rolling_and_year_to_date_measures(spark, either_scale):
    lines = (
        sales(29, 2000, day="2021-01-31")
        + sales(1, 3000, day="2021-12-01")
        + sales(30, 4000, day="2022-02-01")
    )
    star = build_star_schema(spark, lines + sales(40, 1000, day="2022-11-30"))
    rolling_df = trends.rolling_year_median(star)
    constant_medians = dict.fromkeys(range(202202, 202211), 4000)
    expected = {
        202112: 2000,
        202201: None,
        **constant_medians,
        202211: 1000,
        202212: 1000,
    }
    assert collect_as_dict(rolling_df, "annee_mois", "reliable_prix_m2") == expected
    assert trends.market_peak_and_fall(rolling_df).collect() == [
        ("01", "Maison", 202202, 4000, 202211, 1000, 0.75)
    ]

    ytd_by_month = {
        row.annee_mois: row[2:] for row in trends.year_to_date_measures(star).collect()
    }
    assert ytd_by_month[202111] == (29, 5_800_000, 2000, 0, None)
    assert ytd_by_month[202201] == (0, None, None, 29, 2000)
    assert ytd_by_month[202212] == (70, 16_000_000, 1000, 30, 2000)


def test_late_arriving_second_dwelling_excludes_sale_from_later_snapshots(spark):
    late_load_time = datetime(2022, 10, 1, tzinfo=UTC)
    raw_df = make_raw_df(
        spark,
        [
            line("a", "100000"),
            line("b", "300000"),
            line("b", "300000", loaded_at=late_load_time),
        ],
    )
    snapshots_df = figures_as_of_each_load(raw_df)
    assert set(
        to_multiset(snapshots_df, "load_month", "sale_count", "median_prix_m2")
    ) == {(202204, 2, 2000), (202210, 1, 1000)}


def test_shift_to_expensive_commune_is_mix_effect_not_price_effect(spark, either_scale):
    baseline_lines = sales(3, 1000) + sales(1, 5000, commune="01002")
    shifted_lines = sales(1, 1100, day="2022-01-01") + sales(
        3, 5500, commune="01002", day="2022-01-01"
    )
    unmatched_lines = sales(1, 2750, kind=APARTMENT, day="2023-01-01") + sales(
        1, 9000, day="2025-01-01"
    )
    rows = (
        price_change_decomposition(
            build_star_schema(spark, baseline_lines + shifted_lines + unmatched_lines)
        )
        .orderBy("annee")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx((2022, 4, 4, 5500, 1000, 1100, 1.1, 5)),
        (2023, 1, 0, 2750, 5500, None, None, None),
    ]


def test_as_of_join_uses_commune_name_valid_on_sale_date(spark):
    versions = [
        ("01001", "Old", date(2020, 1, 1), date(2022, 1, 1)),
        ("01001", "New", date(2022, 1, 1), date(2023, 1, 1)),
    ]
    history_df = create_local_dataframe(
        spark,
        versions,
        "code_commune string, nom_commune string, valid_from date, valid_to date",
    )
    sale_dates = ["2019-12-31", "2021-12-31", "2022-01-01", "2023-01-01", "never"]
    star = build_star_schema(
        spark,
        [*[line(day, day=day) for day in sale_dates], line("other", commune="09999")],
    )
    rows = (
        sales_with_commune_as_of(star.fact, history_df).orderBy("id_mutation").collect()
    )
    expected = ["out_of_period", "Old", "New", "out_of_period", "incomplete", "unknown"]
    assert [row.nom_commune or row.status for row in rows] == expected


def test_cleaning_funnel_accounts_for_every_transfer_in_year(spark):
    steps = (
        cleaning_funnel(build_star_schema(spark, BOUNDARY_LINES).lines)
        .filter("annee = 2022")
        .orderBy("step")
        .collect()
    )
    assert (steps[0].reached, steps[0].total_price) == (6, 45000)
    assert (
        steps[-1].transfer_count,
        steps[-1].total_price,
        steps[-1].share_of_reached,
    ) == (2, 294000, 1)
    assert [step.reached - step.transfer_count for step in steps] == [
        *(step.reached for step in steps[1:]),
        0,
    ]


def test_repair_impact_reports_inserts_updates_and_deletes(spark):
    # Synthetic data entry errors.
    lines = [line("unit", area="100 m²"), line("zero", commune="1001"), line("fine")]
    lines += [line("two"), line("two", kind="maison")]
    assert set(to_multiset(repair_impact(make_raw_df(spark, lines)))) == {
        ("unit", "insert", None, None, 2000),
        ("zero", "update", "commune_key", 2000, 2000),
        ("two", "delete", None, 2000, None),
    }


def test_median_confidence_intervals_achieve_nominal_coverage(spark):
    rng = random.Random(0)
    commune_codes = [f"{code:05d}" for code in range(500)] * 30
    lines = [
        sales(1, 2500 * math.exp(rng.gauss(0, 0.3)), commune=code)[0]
        for code in commune_codes
    ]
    intervals_df = geography.median_confidence_intervals(
        build_star_schema(spark, lines)
    )
    assert (
        0.92
        <= intervals_df.filter("2500 BETWEEN low_prix_m2 AND high_prix_m2").count()
        / 500
        <= 0.98
    )
