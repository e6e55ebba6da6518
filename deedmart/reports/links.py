"""Links between transfers: repeat sales, nearby comparable sales and shared parcels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from deedmart.models.fact import fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys, stage_lines
from deedmart.models.star import Star
from deedmart.operators.graphs import connected_components
from deedmart.operators.joins import join_lookup
from deedmart.operators.neighbours import NeighbourSearch, find_nearest_earlier
from deedmart.operators.ordering import with_previous_row
from deedmart.storage.scratch import checkpointed

# The source has no dwelling ID, so sales matching on this composite key are assumed to be of the same dwelling.
DWELLING_KEY = ("id_parcelle", "type_bien_key", "surface_bati", "nombre_pieces")
DEFAULT_COMPARABLES_SEARCH = NeighbourSearch(count=5, radius_m=1000.0, max_age_days=365)


def repeat_sales(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pair each sale with the previous sale of the same dwelling to measure price changes without mix effects."""
    fact = fact_sales(
        stage_lines(raw, carry=["id_parcelle"]), rules, carry=["id_parcelle"]
    )
    matchable = fact.filter("date_key IS NOT NULL AND id_parcelle <> ''")
    sales = checkpointed(
        matchable.select(*DWELLING_KEY, "date_key", "id_mutation", "valeur_fonciere")
    )
    return (
        with_previous_row(sales, DWELLING_KEY, ["date_key", "id_mutation"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "id_mutation",
            "previous.id_mutation AS previous_id",
            "id_parcelle",
            "type_bien_key",
            "previous.date_key AS previous_date",
            "date_key",
            "datediff(date_key, previous.date_key) AS days_held",
            "valeur_fonciere / previous.valeur_fonciere AS price_ratio",
        )
    )


def nearest_comparables(
    star: Star, search: NeighbourSearch = DEFAULT_COMPARABLES_SEARCH
) -> DataFrame:
    """Find the nearest recent sales of the same property type for each sale with a date and valid coordinates."""
    geocoded = star.fact.filter(
        "date_key IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    points = geocoded.selectExpr(
        "struct(id_mutation, prix_m2) AS item",
        "type_bien_key AS kind",
        "unix_date(date_key) AS day",
        "longitude",
        "latitude",
    )
    return find_nearest_earlier(checkpointed(points), search).selectExpr(
        "item.id_mutation",
        "position",
        "neighbour.id_mutation AS comparable_id",
        "distance_m",
        "neighbour.prix_m2 AS comparable_prix_m2",
    )


def parcel_linked_transfers(raw: DataFrame) -> DataFrame:
    """Group transfers connected by shared parcels, such as land assemblies, buildings and resale chains.

    Only parcels are graph nodes. Each transfer adds edges from its lowest parcel ID to its other parcels, so a parcel
    is one node regardless of how many transfers share it, and single-parcel transfers add no edges.
    """
    lines = drop_null_keys(raw, "id_mutation").selectExpr(
        "id_mutation", "nullif(id_parcelle, '') AS parcel"
    )
    transfers = checkpointed(
        lines.groupBy("id_mutation").agg(
            F.min("parcel").alias("node"),
            expr("min(parcel) < max(parcel) AS has_several"),
        )
    )
    edges = join_lookup(lines, transfers.filter("has_several"), ["id_mutation"])
    components = checkpointed(
        connected_components(edges.selectExpr("node AS source", "parcel AS target"))
    )

    members = join_lookup(
        drop_null_keys(transfers, "node"), components, ["node"], "left"
    ).selectExpr("id_mutation", "coalesce(component, node) AS component")
    parcel_counts = components.groupBy("component").agg(
        count("*").alias("group_parcels")
    )
    groups = (
        members.groupBy("component")
        .agg(
            F.min("id_mutation").alias("group_id"), count("*").alias("group_transfers")
        )
        .join(parcel_counts, "component", "left")
        .fillna(1, "group_parcels")
    )
    without_parcel = transfers.filter("node IS NULL").selectExpr(
        "id_mutation",
        "id_mutation AS group_id",
        "1L AS group_transfers",
        "0L AS group_parcels",
    )
    return (
        join_lookup(members, groups, ["component"])
        .drop("component")
        .unionByName(without_parcel)
    )
