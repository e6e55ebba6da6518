"""Streaming jobs that maintain the staging table, the fact table and the commune dimension.

Each job resumes from the checkpoint under its `target` folder, processes all available data, and returns the
stored table. There are no watermarks: the lines of one transfer can arrive years apart, and none may be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from deedmart.models.dimensions import (
    COMMUNE_ATTRIBUTES,
    select_dimension_attributes,
    former_code,
)
from deedmart.models.fact import (
    assign_keys,
    aggregate_dwellings,
    is_retained,
    with_unit_price,
)
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys, stage_lines, cast_lines
from deedmart.sources.extracts import classify_deliveries, parse_records
from deedmart.storage.keyed import DELETED
from deedmart.streaming.streams import run_available_now, upsert_streaming_aggregate


def stage_extract_records(
    records: DataFrame, deliveries: DataFrame, target: str
) -> DataFrame:
    """Parse and cast incoming records of loaded deliveries, and append them to the staging table exactly once.

    `deliveries` is the static file log. Malformed records go to a separate partition of the same file sink, so
    a batch's valid and malformed records are committed atomically.
    """
    loaded_deliveries_df = classify_deliveries(deliveries).filter("status = 'loaded'")
    lineage_cols = ["row_id", "file_name"]
    classified_df = (
        cast_lines(
            parse_records(records, loaded_deliveries_df, carry=["row_id"]),
            carry=[*lineage_cols, "rejected_text"],
        )
        .filter("id_mutation IS NOT NULL OR rejected_text IS NOT NULL")
        .withColumn("outcome", expr("if(rejected_text IS NULL, 'staged', 'malformed')"))
    )
    writer = (
        classified_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{target}/records")
    )
    run_available_now(writer, target)
    stored_df = records.sparkSession.read.schema(classified_df.schema).parquet(
        f"{target}/records"
    )
    return stored_df.filter("outcome = 'staged'").selectExpr(
        *lineage_cols, "* EXCEPT (row_id, file_name, rejected_text, outcome)"
    )


def read_malformed_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the malformed records quarantined by `stage_extract_records`."""
    reader = spark.read.schema(
        "row_id bigint, file_name string, rejected_text string, outcome string"
    )
    return (
        reader.parquet(f"{target}/records")
        .filter("outcome = 'malformed'")
        .drop("outcome")
    )


def maintain_fact(
    raw: DataFrame, target: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the fact table: insert a sale on its first dwelling line, and retract it if a second one arrives.

    The streaming state depends on `rules`, so different rules require a different `target`.
    """
    transfers_df = with_unit_price(aggregate_dwellings(stage_lines(raw), rules))
    flagged_df = transfers_df.withColumn(DELETED, ~is_retained(rules).eqNullSafe(True))
    # A transfer that fails the rules on its first line was never inserted, so there is nothing to retract.
    changes_df = assign_keys(
        flagged_df.filter(f"NOT {DELETED} OR nb_locaux_batis > 1"), carry=[DELETED]
    )
    return upsert_streaming_aggregate(
        changes_df, ["id_mutation"], target, large_state=True
    )


def maintain_commune_dimension(raw: DataFrame, target: str) -> DataFrame:
    """Update the commune dimension by upserting the communes affected by each micro-batch."""
    lines_df = drop_null_keys(stage_lines(raw), "code_commune")
    activity_df = lines_df.selectExpr(
        "code_commune", "nom_commune", "code_departement", "date_mutation", "1 AS line"
    )
    # Structured Streaming does not support distinct counts, so deduplicate first and then count.
    former_codes_df = drop_null_keys(
        lines_df.select("code_commune", former_code()), "former_code"
    ).dropDuplicates()
    totals_df = (
        activity_df.unionByName(former_codes_df, allowMissingColumns=True)
        .groupBy("code_commune")
        .agg(
            F.min("nom_commune").alias("nom_commune"),
            F.min("code_departement").alias("code_departement"),
            F.min("date_mutation").alias("premiere_mutation"),
            F.max("date_mutation").alias("derniere_mutation"),
            count("line").alias("nb_lignes_source"),
            count("former_code").alias("nb_anciennes_communes"),
        )
    )
    return upsert_streaming_aggregate(
        select_dimension_attributes(totals_df, COMMUNE_ATTRIBUTES),
        ["commune_key"],
        target,
    )
