"""The 24 data quality checks for the star schema: keys, relationships, accepted values, price bounds and grain."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, isnull, when

from deedmart.errors import CheckFailedError
from deedmart.models.star import (
    DIM_COMMUNE,
    DIM_DATE,
    FACT_TABLE,
    DIM_PROPERTY_TYPE,
    Star,
)
from deedmart.quality import checks
from deedmart.session import create_local_dataframe

logger = logging.getLogger(__name__)

_DIMENSION_BY_KEY = {
    "date_key": DIM_DATE,
    "commune_key": DIM_COMMUNE,
    "type_bien_key": DIM_PROPERTY_TYPE,
}
_ROW_LEVEL_RULES = ("not_null", "bounds")
_FACT_KEYS = ("mutation_key", "id_mutation")
REQUIRED_FACT_COLUMNS = (
    *_FACT_KEYS,
    *_DIMENSION_BY_KEY,
    "valeur_fonciere",
    "surface_bati",
    "prix_m2",
)


@dataclass(frozen=True)
class Check:
    """A data quality rule applied to one column of a model."""

    model: str
    rule: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.model}.{self.column}.{self.rule}"

    def offenders(self, star: Star, within: Sequence[str] = ()) -> DataFrame:
        """Return the rows or values of `star` that fail this check."""
        df, column = star.marts[self.model], self.column
        match self.rule:
            case "not_null":
                return checks.check_not_null(df, column)
            case "unique":
                return checks.check_unique(df, column, within)
            case "relationships":
                return checks.check_relationship(
                    df, column, star.marts[_DIMENSION_BY_KEY[column]], column, within
                )
            case "accepted_values":
                return checks.check_accepted_values(
                    df, column, star.rules.dwelling_types, within
                )
            case "bounds":
                return checks.check_bounds(df, star.rules)
            case "deduplicated":
                return checks.check_deduplicated(star.lines, df, within)
        raise ValueError(f"Unknown rule {self.rule}")


CHECKS = (
    *[Check(FACT_TABLE, "not_null", column) for column in REQUIRED_FACT_COLUMNS],
    *[Check(FACT_TABLE, "unique", key) for key in _FACT_KEYS],
    *[Check(FACT_TABLE, "relationships", key) for key in _DIMENSION_BY_KEY],
    Check(FACT_TABLE, "bounds", "prix_m2"),
    Check(FACT_TABLE, "deduplicated", "valeur_fonciere"),
    *[
        Check(model, rule, key)
        for key, model in _DIMENSION_BY_KEY.items()
        for rule in ("not_null", "unique")
    ],
    Check(DIM_DATE, "not_null", "annee"),
    Check(DIM_COMMUNE, "not_null", "nom_commune"),
    Check(DIM_PROPERTY_TYPE, "accepted_values", "libelle"),
)


@dataclass(frozen=True)
class CheckReport:
    """Failure counts for each check."""

    failures: dict[Check, int]

    def failed(self, model: str | None = None) -> list[Check]:
        """Return the failed checks, optionally filtered by model."""
        return [
            check
            for check, count in self.failures.items()
            if count and model in (None, check.model)
        ]

    @property
    def passed(self) -> bool:
        return not self.failed()

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise CheckFailedError(
                f"Failed checks: {', '.join(check.name for check in self.failed())}"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (check.model, check.rule, check.column, count, not count)
            for check, count in self.failures.items()
        ]
        return create_local_dataframe(
            spark,
            rows,
            "model string, rule string, column_name string, failures bigint, passed boolean",
        )


def count_failures(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Return the failure `count` for each failing `check_name`, evaluating all checks in a single query plan."""
    failures = [
        check.offenders(star, within).selectExpr(
            *within, f"'{check.name}' AS check_name"
        )
        for check in CHECKS
        if check.rule not in _ROW_LEVEL_RULES
    ]
    # Row-level checks share a single scan per model.
    for model, df in star.marts.items():
        conditions = {
            check.name: (
                isnull(check.column)
                if check.rule == "not_null"
                else checks.is_out_of_bounds(star.rules)
            )
            for check in CHECKS
            if check.model == model and check.rule in _ROW_LEVEL_RULES
        }
        names = array(
            *[when(is_invalid, name) for name, is_invalid in conditions.items()]
        )
        failures.append(
            df.filter(reduce(or_, conditions.values())).select(
                *within, explode(array_compact(names))
            )
        )
    return reduce(DataFrame.union, failures).groupBy(*within, "check_name").count()


def run_checks(star: Star) -> CheckReport:
    """Run all checks on a materialized star schema without stopping at the first failure."""
    counts = dict(count_failures(star).collect())
    if counts:
        logger.warning(
            "%d of %d checks failed: %s",
            len(counts),
            len(CHECKS),
            ", ".join(sorted(counts)),
        )
    return CheckReport({check: counts.get(check.name, 0) for check in CHECKS})
