"""Publish complete sales and quarantine incomplete ones for correction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from deedmart.models.fact import FACT_COLUMNS, fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import stage_lines
from deedmart.quality.suite import REQUIRED_FACT_COLUMNS
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed
from deedmart.storage.table import Table

# The rules guarantee that the other required columns are non-null, so only these two have source values to correct.
_SOURCE_COLUMN_BY_KEY = {"date_key": "date_text", "commune_key": "commune_key"}


def quarantine_incomplete_sales(
    raw_lines: DataFrame,
    published_table: Table,
    quarantine_table: Table,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Route sales to the published or quarantine table, and return each missing value with its raw source text.

    Quarantined rows keep the fact columns and add `missing`, a map from each null required column to its source text.
    """
    lines = stage_lines(
        raw_lines.withColumn("date_text", col("date_mutation")), carry=["date_text"]
    )
    sales = checkpointed(fact_sales(lines, rules, carry=["date_text"]))
    is_incomplete = expr(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_FACT_COLUMNS)
    )
    map_exprs = ", ".join(
        f"if({name} IS NULL, map('{name}', {_SOURCE_COLUMN_BY_KEY.get(name, 'NULL')}), map())"
        for name in REQUIRED_FACT_COLUMNS
    )
    incomplete_sales = sales.filter(is_incomplete).selectExpr(
        *FACT_COLUMNS, f"map_concat({map_exprs}) AS missing"
    )
    quarantine_draft, complete_draft = run_concurrently(
        raw_lines.sparkSession,
        lambda: quarantine_table.draft(incomplete_sales),
        lambda: published_table.draft(
            sales.filter(~is_incomplete).select(*FACT_COLUMNS)
        ),
    )
    quarantine_table.publish(quarantine_draft)
    published_table.publish(complete_draft)
    return quarantine_table.read().select(
        "id_mutation",
        explode("missing").alias("column_name", "source_text"),
        "valeur_fonciere",
    )
