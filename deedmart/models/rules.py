"""The cleaning rules that decide which transfers count as market sales."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import col

from deedmart.errors import ConfigurationError

# Source labels for property types and for an ordinary sale.
HOUSE = "Maison"
FLAT = "Appartement"
OUTBUILDING = "Dépendance"
MARKET_SALE = "Vente"

THRESHOLDS = ("surface_bati_min", "prix_m2_min", "prix_m2_max")


@dataclass(frozen=True)
class Rules:
    """The thresholds and labels used to build the fact table.

    Attributes:
        surface_bati_min: Minimum floor area of a dwelling, exclusive. Smaller premises are treated as cellars.
        prix_m2_min: Minimum plausible price per square meter, inclusive. Filters out token prices.
        prix_m2_max: Maximum plausible price per square meter, inclusive. Filters out data entry errors.
        dwelling_types: Property types that count as dwellings.
        natures: Transfer types that count as market sales.
        max_dwellings: Maximum dwelling lines per transfer. Above this, the unit price is not meaningful.
    """

    surface_bati_min: float = 9.0
    prix_m2_min: float = 300.0
    prix_m2_max: float = 20000.0
    dwelling_types: tuple[str, ...] = (HOUSE, FLAT)
    natures: tuple[str, ...] = (MARKET_SALE,)
    max_dwellings: int = 1

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> Self:
        """Create rules from JSON or command-line values. None falls back to the default."""
        overrides = {name: value for name, value in config.items() if value is not None}
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )

    def without_price_bounds(self) -> Self:
        return replace(self, prix_m2_min=-math.inf, prix_m2_max=math.inf)

    def has_dwelling_type(self) -> Column:
        return col("type_local").isin(*self.dwelling_types)

    def is_dwelling(self) -> Column:
        return self.has_dwelling_type() & (
            col("surface_reelle_bati") > self.surface_bati_min
        )

    def has_market_nature(self) -> Column:
        return col("nature_mutation").isin(*self.natures)

    def has_plausible_unit_price(self) -> Column:
        return col("prix_m2").between(self.prix_m2_min, self.prix_m2_max)

    def require_single_dwelling(self) -> None:
        """Raise unless `max_dwellings` is 1, for jobs whose optimizations assume one dwelling line per sale."""
        if self.max_dwellings != 1:
            raise ConfigurationError("This job needs rules with max_dwellings = 1")


DEFAULT_RULES = Rules()
