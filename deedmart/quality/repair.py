"""Opt-in repair of unambiguous formatting errors in raw values. The warehouse never applies it automatically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lower,
    regexp_replace,
    trim,
    when,
)

from deedmart.models.fact import FACT_COLUMNS, diff_facts, fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys, stage_lines
from deedmart.operators.joins import join_lookup
from deedmart.storage.scratch import checkpointed

# Regex (pattern, replacement) pairs for each column's common formatting errors.
_DECIMAL_COMMA_REWRITE = (r"^( *-?[0-9]+),([0-9]+ *)$", "$1.$2")
_AREA_REWRITES = ((r" ?m[²2] *$", ""), _DECIMAL_COMMA_REWRITE)
_REWRITES_BY_COLUMN = {
    "date_mutation": ((r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *$", "$3-$2-$1"),),
    "valeur_fonciere": ((r"(?<=[0-9]) (?=[0-9]{3}\b)| ?€ *$", ""),),
    "code_commune": ((r"^[0-9]{4}$", "0$0"),),
    "code_departement": ((r"^[0-9]$", "0$0"),),
    "surface_reelle_bati": _AREA_REWRITES,
    "nombre_pieces_principales": ((r"^[TF]([0-9]+)$", "$1"),),
    "surface_terrain": _AREA_REWRITES,
    "longitude": (_DECIMAL_COMMA_REWRITE,),
    "latitude": (_DECIMAL_COMMA_REWRITE,),
}


def _build_repair_expressions(rules: Rules) -> dict[str, Column]:
    repairs = {}
    for name, rewrites in _REWRITES_BY_COLUMN.items():
        repairs[name] = col(name)
        for pattern, replacement in rewrites:
            repairs[name] = regexp_replace(repairs[name], pattern, replacement)
    for name, labels in (
        ("type_local", rules.dwelling_types),
        ("nature_mutation", rules.natures),
    ):
        normalized = lower(trim(name))
        repairs[name] = coalesce(
            *[when(normalized == label.lower(), label) for label in labels], name
        )
    return repairs


def repair_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fix day-first dates, units, thousands separators, decimal commas, missing leading zeros and label casing."""
    return raw.withColumns(_build_repair_expressions(rules))


def repair_impact(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the sales that `repair_lines` would insert, update or delete, with the changed columns for updates.

    A repair deletes a sale when it reveals a second dwelling. Only transfers with a repairable line are rebuilt.
    """
    repairs = _build_repair_expressions(rules)
    repairable = drop_null_keys(raw, "id_mutation").filter(
        array(*repairs) != array(*repairs.values())
    )
    affected_ids = checkpointed(repairable.select("id_mutation").distinct())
    lines = checkpointed(join_lookup(raw, affected_ids, ["id_mutation"], "left_semi"))
    old, new = (
        fact_sales(stage_lines(version), rules)
        for version in (lines, repair_lines(lines, rules))
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in FACT_COLUMNS
    )
    return diff_facts(old, new).selectExpr(
        "id_mutation",
        "change",
        f"if(change = 'update', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        "old.prix_m2 AS old_prix_m2",
        "new.prix_m2 AS new_prix_m2",
    )
