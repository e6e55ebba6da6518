"""The dashboard site's data cube: every measure for each combination of territory, year and property type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnull, lit, try_divide, when

from deedmart.measures.base import BASE_MEASURES, measure_overlapping
from deedmart.measures.comparisons import BASE_YEAR, index_100, relative_change
from deedmart.models.dimensions import get_calendar_years, type_dimension
from deedmart.models.rules import HOUSE
from deedmart.models.star import Star
from deedmart.operators.joins import join_groups
from deedmart.session import run_concurrently, create_local_dataframe
from deedmart.storage.scratch import checkpointed

TERRITORY_COLUMNS = ("code_departement", "code_commune")
SELECTION_COLUMNS = (*TERRITORY_COLUMNS, "annee", "libelle")

# Sentinel for every calendar year except the last, which is the prior-year period of the all-years total.
_ALL_BUT_LAST = -1
_EXPLODE_TERRITORIES_SQL = """inline(array_distinct(array(
    struct(string(NULL) AS department, string(NULL) AS commune),
    struct(code_departement AS department, NULL AS commune),
    struct(NULL AS department, code_commune AS commune))))"""


def build_site_cube(star: Star, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute the eleven measures overall, per department and per commune, by year and property type.

    A null dimension value means "all". The cube is dense: cells without sales are included.
    """
    sales, communes = run_concurrently(
        star.spark,
        lambda: star.sales(
            *SELECTION_COLUMNS,
            "date_key",
            "type_bien_key",
            "valeur_fonciere",
            "surface_bati",
            "prix_m2",
        ),
        lambda: checkpointed(star.communes.select(*TERRITORY_COLUMNS)),
    )
    years = get_calendar_years(sales)

    def explode_grouping_sets(df: DataFrame) -> DataFrame:
        periods = f"array_distinct(array(NULL, annee, if(annee + 1 < {years.stop}, {_ALL_BUT_LAST}, NULL)))"
        return (
            _explode_territories(df)
            .withColumn("annee", expr(f"explode({periods})"))
            .withColumn("libelle", expr("explode(array(NULL, libelle))"))
        )

    measures = checkpointed(
        measure_overlapping(
            sales,
            SELECTION_COLUMNS,
            explode_grouping_sets,
            SELECTION_COLUMNS,
            *BASE_MEASURES,
        )
    )
    overall_measures = measures.filter(
        "code_departement IS NULL AND code_commune IS NULL"
    )
    baselines = overall_measures.selectExpr(
        "annee", "libelle", "median_prix_m2 AS baseline"
    )
    labels = [row.libelle for row in type_dimension(sales).collect()]
    grid = join_groups(
        _build_dimension_grid(communes, years, labels), baselines, ["annee", "libelle"]
    )
    cells = join_groups(grid, measures, SELECTION_COLUMNS)

    def lookup_in_territory(measure: str, condition: str, *keys: str) -> Column:
        return expr(f"max(if({condition}, {measure}, NULL))").over(
            Window.partitionBy(*TERRITORY_COLUMNS, *keys)
        )

    prior_year_window = (
        Window.partitionBy(*TERRITORY_COLUMNS, "libelle")
        .orderBy("annee")
        .rangeBetween(-1, -1)
    )
    all_years_prior = when(
        isnull("annee"),
        lookup_in_territory("median_prix_m2", f"annee = {_ALL_BUT_LAST}", "libelle"),
    )
    cells_with_baselines = cells.repartition(*TERRITORY_COLUMNS).withColumns(
        {
            "prior_prix_m2": all_years_prior.otherwise(
                F.max("median_prix_m2").over(prior_year_window)
            ),
            "base": lookup_in_territory(
                "median_prix_m2", f"annee = {base_year}", "libelle"
            ),
            "houses": lookup_in_territory(
                "sale_count", f"libelle = '{HOUSE}'", "annee"
            ),
        }
    )
    return cells_with_baselines.filter(
        f"annee IS DISTINCT FROM {_ALL_BUT_LAST}"
    ).select(
        *SELECTION_COLUMNS,
        *BASE_MEASURES,
        "prior_prix_m2",
        relative_change("median_prix_m2", "prior_prix_m2").alias("yoy_change"),
        index_100("median_prix_m2", "base").alias("index_100"),
        try_divide("houses", "sale_count").alias("house_share"),
        relative_change("median_prix_m2", "baseline").alias("territory_gap"),
    )


def _explode_territories(df: DataFrame) -> DataFrame:
    """Explode each row to the overall, department and commune levels, skipping a null department or commune."""
    exploded = df.selectExpr("*", _EXPLODE_TERRITORIES_SQL).drop(*TERRITORY_COLUMNS)
    return exploded.withColumnsRenamed(
        {"department": "code_departement", "commune": "code_commune"}
    )


def _build_dimension_grid(
    communes: DataFrame, years: range, labels: list[str]
) -> DataFrame:
    null_territory = create_local_dataframe(
        communes.sparkSession,
        [(None, None)],
        "code_departement string, code_commune string",
    )
    periods = ", ".join(f"{year}L" for year in (_ALL_BUT_LAST, *years))
    return (
        _explode_territories(communes.union(null_territory))
        .distinct()
        .withColumn("annee", expr(f"explode(array(NULL, {periods}))"))
        .withColumn("libelle", explode(lit([None, *labels]).cast("array<string>")))
    )
