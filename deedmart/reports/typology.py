"""Property mix reports: room counts, floor areas, house share and the price effect of outbuildings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from deedmart.measures.comparisons import house_share
from deedmart.models.fact import aggregate_transfers, build_fact_rows
from deedmart.models.rules import DEFAULT_RULES, FLAT, HOUSE, Rules
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star, with_attributes
from deedmart.operators.quantiles import aggregate, median
from deedmart.storage.scratch import checkpointed


def _pivot_measures(
    sales: DataFrame, group_cols: Sequence[str], **segments: str
) -> DataFrame:
    """Compute the count (`<segment>_sales`) and median (`<segment>_prix_m2`) for each segment's SQL condition."""
    price_cols = {
        segment: expr(f"if({condition}, prix_m2, NULL)")
        for segment, condition in segments.items()
    }
    measures = {}
    for segment in segments:
        measures |= {
            f"{segment}_sales": count(segment),
            f"{segment}_prix_m2": median(segment),
        }
    return aggregate(sales.withColumns(price_cols), group_cols, **measures)


def type_by_rooms(star: Star) -> DataFrame:
    """Return the median price per m² of houses and of flats by room count."""
    sales = star.sales("nombre_pieces", "libelle", "prix_m2")
    return _pivot_measures(
        sales,
        ["nombre_pieces"],
        house=f"libelle = '{HOUSE}'",
        flat=f"libelle = '{FLAT}'",
    )


def area_distribution(star: Star, bucket_width: int = 10) -> DataFrame:
    """Return the count and share of each property type's sales per floor-area bucket of `bucket_width` m²."""
    bucket = expr(f"floor(surface_bati / {bucket_width}) * {bucket_width} AS area_from")
    bucket_counts = star.fact.groupBy("type_bien_key", bucket).agg(
        count("*").alias("sale_count")
    )
    type_total = F.sum("sale_count").over(Window.partitionBy("type_bien_key"))
    return bucket_counts.withColumn("share", col("sale_count") / type_total)


def house_share_by_commune(star: Star) -> DataFrame:
    """Return the share of each commune's sales that are houses."""
    sales = with_attributes(drop_null_keys(star.fact, "commune_key"), ["libelle"])
    commune_names = star.communes.select("commune_key", "nom_commune")
    return commune_names.join(
        house_share(sales, ["commune_key"]), "commune_key", "right"
    )


def annex_effect(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the price per m² of dwellings sold alone with those whose price also covers other premises."""
    group_cols = ["annee", "type_bien_key"]
    transfers = aggregate_transfers(
        lines, rules, annexes=expr("count_if(type_local <> '' AND NOT is_dwelling)")
    )
    dated_sales = drop_null_keys(
        build_fact_rows(transfers, rules, carry=["annexes"]), "date_key"
    )
    sales = checkpointed(
        with_attributes(dated_sales, group_cols).select(
            *group_cols, "annexes", "prix_m2"
        )
    )
    pivoted = _pivot_measures(
        sales, group_cols, alone="annexes = 0", bundled="annexes > 0"
    )
    return pivoted.select(
        *group_cols,
        "alone_sales",
        "bundled_sales",
        "alone_prix_m2",
        "bundled_prix_m2",
        try_divide("bundled_prix_m2", "alone_prix_m2").alias("bundled_ratio"),
    )
