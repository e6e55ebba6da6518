"""End-to-end warehouse refresh from delivered extracts, and validation of each extract in isolation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, lit, sort_array

from deedmart.models.dimensions import (
    build_commune_dimension,
    date_dimension,
    type_dimension,
)
from deedmart.models.fact import fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import stage_lines
from deedmart.models.star import StoredStar
from deedmart.plans.export import export_star
from deedmart.plans.warehouse import BuildResult, Warehouse
from deedmart.quality.suite import count_failures
from deedmart.session import run_concurrently
from deedmart.sources.deliveries import Deliveries
from deedmart.sources.raw_table import ingest_extracts
from deedmart.storage.scratch import checkpointed


def refresh_warehouse(
    landing_dir: str,
    warehouse: Warehouse,
    export_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> BuildResult:
    """Ingest new extracts, rebuild and validate the star schema, and export it as Parquet if every check passes.

    This is a full rebuild from all ingested lines, because a new line can invalidate an already published sale.
    """
    raw_table_path = f"{warehouse.path}/raw"
    ingest_extracts(warehouse.spark, landing_dir, raw_table_path)
    build_result = warehouse.build(raw_table_path, rules)
    if build_result.checks.passed:
        export_star(warehouse, export_dir)
    return build_result


def refreshed_sales(build_result: BuildResult) -> DataFrame:
    """Return the refreshed sales with their main dimension attributes and an `exported` flag."""
    return build_result.star.sales(
        "id_mutation",
        "date_key",
        "annee_trimestre",
        "commune_key",
        "nom_commune",
        "code_departement",
        "issue_de_fusion",
        "libelle",
        "valeur_fonciere",
        "prix_m2",
    ).withColumn("exported", lit(build_result.checks.passed))


def validate_each_extract(
    deliveries: Deliveries, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build and validate a separate star schema per extract, and report its failed checks. Nothing is published.

    The file name is added to every key, so a single run of the models and checks covers all extracts.
    """
    spark = deliveries.spark
    group_cols = ["file_name"]
    lines = checkpointed(
        stage_lines(deliveries.lines(deliveries.extract_names()), carry=group_cols)
    )
    fact, communes = run_concurrently(
        spark,
        lambda: checkpointed(fact_sales(lines, rules, group_cols)),
        lambda: checkpointed(build_commune_dimension(lines, group_cols)),
    )
    dates, types = run_concurrently(
        spark,
        lambda: checkpointed(date_dimension(fact, group_cols)),
        lambda: checkpointed(type_dimension(fact, group_cols)),
    )
    failures = count_failures(
        StoredStar(fact, communes, dates, types, lambda: lines, rules), group_cols
    )
    failed_checks = failures.groupBy(*group_cols).agg(
        sort_array(collect_list("check_name")).alias("names")
    )

    models = {
        "staged_lines": lines,
        "sale_count": fact,
        "commune_count": communes,
        "calendar_days": dates,
        "type_count": types,
    }
    report = deliveries.log.filter("status = 'loaded'").select(*group_cols)
    for count_col, df in models.items():
        report = report.join(
            df.groupBy(*group_cols).agg(count("*").alias(count_col)), group_cols, "left"
        )
    return (
        report.fillna(0)
        .join(failed_checks, group_cols, "left")
        .selectExpr(
            *group_cols,
            *models,
            "bigint(coalesce(array_size(names), 0)) AS failed_checks",
            "names IS NULL AS passed",
            "coalesce(names, array()) AS failed_check_names",
        )
    )
