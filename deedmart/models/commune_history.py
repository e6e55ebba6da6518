"""Commune history: a type 2 slowly changing dimension (SCD) built from the official register and its events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, max_by

from deedmart.operators.graphs import resolve_pointer_chains
from deedmart.operators.joins import join_lookup
from deedmart.storage.table import Table

MERGER = "fusion"
RENAMING = "renommage"


def build_commune_history(register: DataFrame, events: DataFrame) -> DataFrame:
    """Build one row per commune and contiguous period under one name. `valid_to` is exclusive and null if current.

    A commune ends at its first merger into another one. For renamings on the same day, the highest `event_id` is
    used. Events on or before a commune's creation date, or on or after its end date, are ignored.
    """
    creation_dates = register.select("code_commune", "date_creation")
    valid_events = join_lookup(events, creation_dates, ["code_commune"]).filter(
        "date_effet > date_creation"
    )
    first_mergers = (
        valid_events.filter(
            f"type_evenement = '{MERGER}' AND code_absorbant <> code_commune"
        )
        .groupBy("code_commune")
        .agg(expr("min(struct(date_effet, event_id, code_absorbant)) AS merger"))
    )
    renamings = (
        valid_events.filter(
            f"type_evenement = '{RENAMING}' AND nouveau_nom IS NOT NULL"
        )
        .groupBy("code_commune", col("date_effet").alias("valid_from"))
        .agg(max_by("nouveau_nom", "event_id").alias("nom_commune"))
    )
    communes = register.select("code_commune", "code_departement").join(
        first_mergers, "code_commune", "left"
    )
    version_window = Window.partitionBy("code_commune").orderBy("valid_from")
    return (
        register.selectExpr(
            "code_commune", "date_creation AS valid_from", "nom_commune"
        )
        .unionByName(renamings)
        .join(communes, "code_commune")
        .filter("merger IS NULL OR valid_from < merger.date_effet")
        .withColumn("name_before", lag("nom_commune").over(version_window))
        .filter("nom_commune IS DISTINCT FROM name_before")
        .withColumn("renamed_on", lead("valid_from").over(version_window))
        .selectExpr(
            "code_commune",
            "valid_from",
            "coalesce(renamed_on, merger.date_effet) AS valid_to",
            "nom_commune",
            "code_departement",
            "renamed_on IS NULL AND merger IS NULL AS is_current",
            "if(renamed_on IS NULL, merger.code_absorbant, NULL) AS absorbed_by",
        )
    )


def merge_commune_events(
    register: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Merge new events into the dimension stored at `path` and return the updated history.

    Events whose id is already logged are skipped, and the history is rebuilt from the full log. A backdated event
    therefore rewrites the periods after it, and replaying events is idempotent.
    """
    event_log = Table(register.sparkSession, f"{path}/events")
    if event_log.exists():
        existing_events = event_log.read()
        events = existing_events.unionByName(
            events.join(existing_events, "event_id", "left_anti")
        )
    history = build_commune_history(register, event_log.replace(events))
    return Table(register.sparkSession, f"{path}/history").replace(history)


def sales_with_commune_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Join each sale to the commune version valid on the sale date. `status` gives the reason if none matches."""
    # Pad the history with null-name periods before creation and after the end, so every date has exactly one match.
    validity_bounds = history.groupBy("code_commune").agg(
        F.min("valid_from").alias("created"),
        max_by("valid_to", "valid_from").alias("ended"),
    )
    before_creation = validity_bounds.selectExpr("code_commune", "created AS valid_to")
    after_end = validity_bounds.filter("ended IS NOT NULL").selectExpr(
        "code_commune", "ended AS valid_from"
    )
    periods = (
        history.unionByName(before_creation, allowMissingColumns=True)
        .unionByName(after_end, allowMissingColumns=True)
        .selectExpr(
            "code_commune AS dated_key",
            "valid_from",
            "valid_to",
            "nom_commune",
            "true AS known",
        )
    )
    sales = fact.withColumn(
        "dated_key", expr("if(date_key IS NULL, NULL, commune_key)")
    )
    return (
        join_lookup(sales, periods, ["dated_key"], "left")
        .filter(
            "(valid_from IS NULL OR valid_from <= date_key) AND (valid_to IS NULL OR date_key < valid_to)"
        )
        .selectExpr(
            "id_mutation",
            "date_key",
            "commune_key",
            """CASE WHEN dated_key IS NULL THEN 'incomplete'
                    WHEN known IS NULL THEN 'unknown'
                    WHEN nom_commune IS NULL THEN 'out_of_period'
                    ELSE 'matched' END AS status""",
            "nom_commune",
            "if(nom_commune IS NULL, NULL, valid_from) AS valid_from",
        )
    )


def resolve_commune_successors(history: DataFrame) -> DataFrame:
    """Map every commune to its current successor: itself if still active, null if its merger chain has a cycle."""
    mergers = history.filter("absorbed_by IS NOT NULL").selectExpr(
        "code_commune AS node", "absorbed_by AS target"
    )
    absorbed = resolve_pointer_chains(mergers).selectExpr(
        "node AS code_commune", "target AS current_code", "int(hops) AS hops"
    )
    current_versions = history.filter("is_current")
    active = current_versions.selectExpr(
        "code_commune", "code_commune AS current_code", "0 AS hops"
    )
    current_names = current_versions.selectExpr(
        "code_commune AS current_code", "nom_commune AS current_name"
    )
    successors = join_lookup(
        absorbed.unionByName(active), current_names, ["current_code"], "left"
    )
    return successors.select("code_commune", "current_code", "current_name", "hops")
