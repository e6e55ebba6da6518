"""Least squares with year fixed effects, scaling to any number of rows and panel units (e.g. communes).

Spark aggregates the rows into sums per year pair, so the remaining linear system only grows with the number of years.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, struct

# A variable is treated as collinear when its share of unexplained variance is below this threshold.
COLLINEARITY_TOLERANCE = 1e-10


class YearGraph:
    """Weighted graph of the years the data compares. Levels are only comparable within a connected component."""

    def __init__(self, years: Iterable[int], edges: Iterable[tuple[int, int, float]]):
        self.years = sorted(set(years))
        self.place = {year: index for index, year in enumerate(self.years)}
        weights = np.zeros((len(self.years), len(self.years)))
        self._anchor = np.arange(len(self.years))
        for year_a, year_b, weight in edges:
            nodes = [self.place[year_a], self.place[year_b]]
            weights[nodes, nodes[::-1]] += weight
            self._anchor[np.isin(self._anchor, self._anchor[nodes])] = self._anchor[
                nodes
            ].min()
        self._laplacian = np.diag(weights.sum(axis=1)) - weights

    def linked(self, year_a: int, year_b: int) -> bool:
        in_graph = year_a in self.place and year_b in self.place
        return (
            in_graph
            and self._anchor[self.place[year_a]] == self._anchor[self.place[year_b]]
        )

    def levels(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the normal equations for `rhs`, fixing the first year of each connected component at 0."""
        is_free = self._anchor != np.arange(len(self.years))
        levels = np.zeros(rhs.shape)
        levels[is_free] = np.linalg.solve(
            self._laplacian[np.ix_(is_free, is_free)], rhs[is_free]
        )
        return levels


@dataclass(frozen=True)
class PanelFit:
    """A least-squares solution: a slope per covariate and an effect per year. `counts` is the row count per year."""

    slopes: dict[str, float]
    effects: dict[int, float]
    counts: dict[int, int]
    graph: YearGraph
    # Sensitivity of each year effect to each null-space direction of the slopes (which leaves the fit unchanged).
    slack: np.ndarray

    def contrast(self, year: int, base_year: int) -> float | None:
        """Return the effect of `year` minus that of `base_year`, or None if the difference is not identifiable."""
        if not self.graph.linked(year, base_year):
            return None
        sensitivity = (
            self.slack[self.graph.place[year]] - self.slack[self.graph.place[base_year]]
        )
        return (
            self.effects[year] - self.effects[base_year]
            if np.allclose(sensitivity, 0, atol=1e-8)
            else None
        )


def fit_panel(
    df: DataFrame,
    series_col: str,
    unit_col: str,
    year_col: str,
    target_col: str,
    covariates: Sequence[str],
) -> dict[str, PanelFit]:
    """For each series, regress `target_col` on the covariates with unit and year fixed effects.

    Unit effects are never estimated: demeaning every variable by unit (the within transformation) removes them exactly.
    """
    variables = [*covariates, target_col]
    pairs = list(product(variables, repeat=2))
    unit_year_stats = df.groupBy(series_col, unit_col, col(year_col).alias("year")).agg(
        count("*").alias("n"),
        *[expr(f"avg({name}) AS mean_{name}") for name in variables],
        *[
            expr(f"covar_pop({min(a, b)}, {max(a, b)}) AS cov_{a}_{b}")
            for a, b in pairs
        ],
    )
    unit_window = Window.partitionBy(series_col, unit_col)
    demeaned = unit_year_stats.select(
        "*",
        F.sum("n").over(unit_window).alias("unit_n"),
        collect_list(struct("year", "n")).over(unit_window).alias("unit_years"),
        *[
            expr(f"sum(n * mean_{name})").over(unit_window).alias(f"unit_{name}")
            for name in variables
        ],
    ).selectExpr(
        "*",
        *[f"mean_{name} - unit_{name} / unit_n AS off_{name}" for name in variables],
    )

    def build_same_year_sums(terms: Iterable[str]) -> str:
        return "array({})".format(
            ", ".join(f"sum(if(other.year = year, {term}, 0))" for term in terms)
        )

    year_pair_sums = (
        demeaned.withColumn("other", explode("unit_years"))
        .groupBy(series_col, "year", col("other.year").alias("other_year"))
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n / unit_n * other.n) AS link"),
            expr(build_same_year_sums(f"n * off_{name}" for name in variables)).alias(
                "pulls"
            ),
            expr(
                build_same_year_sums(
                    f"n * (cov_{a}_{b} + off_{a} * off_{b})" for a, b in pairs
                )
            ).alias("products"),
        )
    )
    rows_by_series = defaultdict(list)
    for row in year_pair_sums.collect():
        rows_by_series[row[series_col]].append(row)
    return {
        name: _solve_fixed_effects(year_pairs, covariates)
        for name, year_pairs in rows_by_series.items()
    }


def _solve_fixed_effects(
    year_pairs: Sequence[Row], covariates: Sequence[str]
) -> PanelFit:
    """Partial out the year effects, then regress the residualized target on the residualized covariates."""
    diagonal = sorted(
        (row for row in year_pairs if row.year == row.other_year),
        key=lambda row: row.year,
    )
    edges = [
        (row.year, row.other_year, row.link)
        for row in year_pairs
        if row.year < row.other_year
    ]
    graph = YearGraph((row.year for row in diagonal), edges)
    rhs = np.array([row.pulls for row in diagonal])
    gram = np.sum([row.products for row in diagonal], axis=0).reshape(rhs.shape[1], -1)
    levels = graph.levels(rhs)
    residual_gram = gram - rhs.T @ levels

    eigvals, eigvecs = np.linalg.eigh(residual_gram[:-1, :-1])
    cutoff = COLLINEARITY_TOLERANCE * (
        np.trace(gram[:-1, :-1])
        + COLLINEARITY_TOLERANCE * sum(row.n for row in diagonal)
    )
    identified = eigvals > cutoff
    slopes = eigvecs[:, identified] @ (
        eigvecs[:, identified].T @ residual_gram[:-1, -1] / eigvals[identified]
    )
    effects = levels[:, -1] - levels[:, :-1] @ slopes
    return PanelFit(
        slopes=dict(zip(covariates, slopes.tolist(), strict=True)),
        effects=dict(zip(graph.years, effects.tolist(), strict=True)),
        counts={row.year: row.n for row in diagonal},
        graph=graph,
        slack=levels[:, :-1] @ eigvecs[:, ~identified],
    )
