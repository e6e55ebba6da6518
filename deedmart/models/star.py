"""The star schema as a single object, and the denormalized view used by measures and reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deedmart.errors import MissingColumnError
from deedmart.functions.calendar import CALENDAR_ATTRIBUTES
from deedmart.models.dimensions import (
    COMMUNE_ATTRIBUTES,
    TYPE_ATTRIBUTES,
    build_commune_dimension,
    date_dimension,
    type_dimension,
)
from deedmart.models.fact import FACT_COLUMNS, fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys
from deedmart.operators.joins import join_lookup
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed

FACT_TABLE = "fct_mutation"
DIM_COMMUNE = "dim_commune"
DIM_DATE = "dim_date"
DIM_PROPERTY_TYPE = "dim_type_bien"
MARTS = (FACT_TABLE, DIM_COMMUNE, DIM_DATE, DIM_PROPERTY_TYPE)

# Maps each column of the denormalized view to the fact column needed to derive it or look it up.
_FACT_COLUMN_BY_ATTRIBUTE = (
    {name: name for name in FACT_COLUMNS}
    | dict.fromkeys(CALENDAR_ATTRIBUTES, "date_key")
    | dict.fromkeys(COMMUNE_ATTRIBUTES, "commune_key")
    | dict.fromkeys(TYPE_ATTRIBUTES, "type_bien_key")
)
_KEY_DERIVED_ATTRIBUTES = (
    CALENDAR_ATTRIBUTES
    | TYPE_ATTRIBUTES
    | {"commune_key": "commune_key", "code_commune": "commune_key"}
)

WIDE_COLUMNS = (
    "id_mutation",
    "date_key",
    "annee",
    "trimestre",
    "mois",
    "nom_mois",
    "est_week_end",
    "commune_key",
    "nom_commune",
    "code_departement",
    "issue_de_fusion",
    "libelle",
    "ordre_affichage",
    "valeur_fonciere",
    "surface_bati",
    "nombre_pieces",
    "prix_m2",
)


def with_attributes(sales: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the attributes in `names` that can be derived from a key, such as the year, without a dimension join."""
    return sales.withColumns(
        {
            name: expr(_KEY_DERIVED_ATTRIBUTES[name])
            for name in names
            if name in _KEY_DERIVED_ATTRIBUTES
        }
    )


class Star:
    """A star schema: the staged lines, the fact table built from them using `rules`, and its three dimensions."""

    lines: DataFrame
    fact: DataFrame
    communes: DataFrame
    dates: DataFrame
    types: DataFrame

    def __init__(self, spark: SparkSession, rules: Rules):
        self.spark = spark
        self.rules = rules

    @property
    def marts(self) -> dict[str, DataFrame]:
        """The fact and dimension tables, keyed by published table name."""
        return {
            FACT_TABLE: self.fact,
            DIM_COMMUNE: self.communes,
            DIM_DATE: self.dates,
            DIM_PROPERTY_TYPE: self.types,
        }

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per sale with the given fact and dimension columns. The result is cheap to reuse.

        Sales without a date or a commune are kept, with nulls for that dimension.
        """
        columns = tuple(dict.fromkeys(columns))
        if unknown_columns := [
            name for name in columns if name not in _FACT_COLUMN_BY_ATTRIBUTE
        ]:
            raise MissingColumnError(
                f"The star has no column(s) {', '.join(unknown_columns)}"
            )
        lookup_columns = [
            name
            for name in columns
            if name in COMMUNE_ATTRIBUTES and name not in _KEY_DERIVED_ATTRIBUTES
        ]
        fact_columns = list(
            dict.fromkeys(_FACT_COLUMN_BY_ATTRIBUTE[name] for name in columns)
        )
        if lookup_columns:
            fact, communes = run_concurrently(
                self.spark,
                lambda: self._fact_columns(fact_columns),
                lambda: self._commune_columns(lookup_columns),
            )
            sales_df = join_lookup(fact, communes, ["commune_key"], "left")
        else:
            sales_df = self._fact_columns(fact_columns)
        return with_attributes(sales_df, columns).select(*columns)

    def wide(self) -> DataFrame:
        """Return the sales that match all three dimensions as one denormalized table for analysts."""
        communes = self._commune_columns(
            ["nom_commune", "code_departement", "issue_de_fusion"]
        )
        joined = join_lookup(
            drop_null_keys(self.fact, "date_key"), communes, ["commune_key"]
        )
        return with_attributes(joined, WIDE_COLUMNS).select(*WIDE_COLUMNS)

    def _fact_columns(self, columns: Sequence[str]) -> DataFrame:
        return self.fact.select(*columns)

    def _commune_columns(self, columns: Sequence[str]) -> DataFrame:
        return self.communes.select("commune_key", *columns)


class StoredStar(Star):
    """A star schema backed by four stored tables. Lines are loaded lazily, so the source need not be available."""

    def __init__(
        self,
        fact: DataFrame,
        communes: DataFrame,
        dates: DataFrame,
        types: DataFrame,
        open_lines: Callable[[], DataFrame],
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(fact.sparkSession, rules)
        self.fact = fact
        self.communes = communes
        self.dates = dates
        self.types = types
        self._open_lines = open_lines

    @cached_property
    def lines(self) -> DataFrame:
        return self._open_lines()


class DerivedStar(Star):
    """A star schema computed lazily from staged lines, for reports that have no stored warehouse to read.

    Only the requested columns are parsed, shuffled and checkpointed.
    """

    def __init__(self, lines: DataFrame, rules: Rules = DEFAULT_RULES):
        super().__init__(lines.sparkSession, rules)
        self.lines = lines

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.lines, self.rules)

    @cached_property
    def communes(self) -> DataFrame:
        return build_commune_dimension(self.lines)

    @cached_property
    def dates(self) -> DataFrame:
        return date_dimension(self.fact)

    @cached_property
    def types(self) -> DataFrame:
        return type_dimension(self.fact)

    def _fact_columns(self, columns: Sequence[str]) -> DataFrame:
        return checkpointed(self.fact.select(*columns))

    def _commune_columns(self, columns: Sequence[str]) -> DataFrame:
        # Without the line count, the optimizer drops the dimension's hash pre-aggregation as redundant.
        checkpoint_columns = dict.fromkeys(
            ["commune_key", *columns, "nb_lignes_source"]
        )
        return checkpointed(self.communes.select(*checkpoint_columns)).select(
            "commune_key", *columns
        )
