"""Test the star schema models on hand-checked source lines and verify their query plans."""

from datetime import date

import pytest

from deedmart.datasets import build_derived_star
from deedmart.errors import MissingColumnError
from deedmart.models.commune_history import merge_commune_events
from deedmart.models.fact import aggregate_dwellings, fact_sales
from deedmart.models.rules import Rules
from deedmart.models.staging import STAGING_VIEW, publish_staging
from deedmart.quality.audits import exclusion_reasons
from deedmart.session import create_local_dataframe
from tests.builders import (
    BOUNDARY_LINES,
    to_multiset,
    collect_as_dict,
    line,
    make_raw_df,
    build_star_schema,
)


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(spark, BOUNDARY_LINES)


def test_staging_view_excludes_lines_without_id(spark):
    publish_staging(make_raw_df(spark, BOUNDARY_LINES))
    assert (
        spark.table(STAGING_VIEW).count(),
        len(spark.table(STAGING_VIEW).columns),
    ) == (17, 17)


def test_staging_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnError, match="nombre_lots"):
        publish_staging(make_raw_df(spark, []).drop("nombre_lots"))


def test_fact_keeps_sales_that_pass_all_rules(star):
    assert collect_as_dict(star.fact, "id_mutation", "prix_m2") == {
        "with annexes": 2000,
        "comma": 3000.01,
        "plain": 2200,
        "lowest": 300,
        "highest": 20000,
        "with cellar": 4000,
    }
    land_areas = collect_as_dict(star.fact, "id_mutation", "surface_terrain")
    assert (land_areas["with annexes"], land_areas["comma"]) == (500, 0)


def test_every_excluded_transfer_has_exclusion_reason(star):
    assert collect_as_dict(
        exclusion_reasons(star.lines).filter("outcome <> 'retained'"),
        "id_mutation",
        "outcome",
    ) == {
        "too cheap": "too_cheap",
        "too dear": "too_dear",
        "nine metres": "area",
        "twice": "several_dwellings",
        "exchange": "nature",
        "unreadable": "price",
        "free": "price",
    }


def test_fact_ignores_line_order_and_non_dwelling_lines(spark, star):
    land_lines = [
        {**record, "type_local": None, "valeur_fonciere": "1"}
        for record in BOUNDARY_LINES
    ]
    assert to_multiset(
        build_star_schema(spark, land_lines + BOUNDARY_LINES[::-1]).fact
    ) == to_multiset(star.fact)


def test_dwelling_count_includes_non_sale_lines(spark):
    assert build_star_schema(
        spark, [line("a"), line("a", price=None, nature_mutation="Echange")]
    ).fact.isEmpty()


def test_conflicting_natures_resolve_to_minimum_if_allowed_by_rules(spark):
    natures_by_transfer = {
        "listed": ["Vente", "vente", None],
        "unlisted": ["Vente", "Legs"],
        "both": ["Vente", "Echange"],
    }
    lines = [
        line(transfer_id, nature_mutation=nature)
        for transfer_id, natures in natures_by_transfer.items()
        for nature in natures
    ]
    sales_df = aggregate_dwellings(
        build_star_schema(spark, lines).lines, Rules(natures=("Vente", "Echange"))
    )
    actual = collect_as_dict(sales_df, "id_mutation", "nature_mutation")
    assert actual == {"listed": "Vente", "unlisted": None, "both": "Echange"}


@pytest.mark.parametrize(
    ("rules", "changed"),
    [
        (Rules(surface_bati_min=5), {"nine metres", "with cellar"}),
        (Rules(prix_m2_min=200, prix_m2_max=15000), {"too cheap", "highest"}),
        (Rules(natures=("Vente", "Echange"), max_dwellings=2), {"exchange", "twice"}),
        (Rules(dwelling_types=("Maison",)), {"comma", "highest", "with cellar"}),
    ],
)
def test_every_rule_can_be_overridden(star, rules, changed):
    ids_before, ids_after = (
        {row.id_mutation for row in fact_df.collect()}
        for fact_df in (star.fact, fact_sales(star.lines, rules))
    )
    assert ids_before ^ ids_after == changed


def test_dimensions(star):
    assert set(
        to_multiset(
            star.communes,
            "commune_key",
            "nb_lignes_source",
            "nb_anciennes_communes",
            "issue_de_fusion",
        )
    ) == {
        ("01001", 5, 0, False),
        ("01002", 5, 2, True),
        ("01004", 6, 0, False),
        ("2A003", 1, 0, False),
    }
    dates = {row.date_key: tuple(row)[2:] for row in star.dates.collect()}
    assert (len(dates), min(dates), max(dates)) == (
        1461,
        date(2021, 1, 1),
        date(2024, 12, 31),
    )
    assert dates[date(2021, 3, 7)] == (
        2021,
        1,
        3,
        "March",
        7,
        0,
        True,
        202103,
        "2021-T1",
    )
    assert collect_as_dict(star.types, "libelle", "ordre_affichage") == {
        "Maison": 1,
        "Appartement": 2,
    }


def test_denormalized_sales_reject_unknown_column(star):
    with pytest.raises(MissingColumnError, match="colour"):
        star.sales("annee", "colour")


def test_fact_plan_prunes_columns_with_one_shuffle_and_no_sort_or_python_udf(
    spark, sample_dir, capsys
):
    build_derived_star(spark, sample_dir).fact.select("prix_m2").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 1
    assert "partial_count" in plan and "Python" not in plan and "Sort" not in plan
    assert (
        "In(type_local, [Appartement,Maison])" in plan
        and "IsNotNull(id_mutation)" in plan
    )
    assert "longitude" not in plan and "code_commune" not in plan


def test_history_merge_handles_backdated_and_replayed_events(spark, tmp_path):
    def merge_events(*events):
        schema = (
            "event_id bigint, date_effet date, type_evenement string, code_commune string, "
            "code_absorbant string, nouveau_nom string"
        )
        history_df = merge_commune_events(
            registry_df, create_local_dataframe(spark, events, schema), str(tmp_path)
        )
        return sorted(
            to_multiset(
                history_df, "valid_from", "valid_to", "nom_commune", "absorbed_by"
            ).elements()
        )

    created_on = date(1990, 1, 1)
    renamed_on = date(2018, 1, 1)
    merged_on = date(2020, 1, 1)
    registry_df = create_local_dataframe(
        spark,
        [("a", "Old", "01", created_on)],
        "code_commune string, nom_commune string, code_departement string, date_creation date",
    )
    merger_event = (1, merged_on, "fusion", "a", "b", None)
    rename_event = (2, renamed_on, "renommage", "a", None, "New")
    assert merge_events(merger_event) == [(created_on, merged_on, "Old", "b")]
    expected_history = [
        (created_on, renamed_on, "Old", None),
        (renamed_on, merged_on, "New", "b"),
    ]
    assert merge_events(rename_event) == expected_history
    assert merge_events(rename_event, merger_event) == expected_history
