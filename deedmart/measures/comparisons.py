"""The five measures that compare the filtered sales with a baseline.

Each takes the unfiltered, denormalized sales because its baseline lies outside the filter context: it clears or
overrides the grouping columns and filters of one dimension and keeps all the others.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    try_divide,
)

from deedmart.functions.calendar import CALENDAR_ATTRIBUTES
from deedmart.measures.base import BASE_MEASURES, Filters, apply_filters, measure
from deedmart.models.dimensions import (
    COMMUNE_ATTRIBUTES,
    TYPE_ATTRIBUTES,
    get_calendar_years,
    date_dimension,
    type_dimension,
)
from deedmart.models.rules import HOUSE
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star, with_attributes
from deedmart.operators.joins import join_groups
from deedmart.operators.quantiles import aggregate, median
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed

BASE_YEAR = 2021

_DAY_GRAIN_COLUMNS = {"date_key", "date", "jour_du_mois"}


def relative_change(current: str, baseline: str) -> Column:
    """Return the fractional change: null without a baseline, and -1 if only the current value is missing."""
    return expr(f"try_divide(coalesce({current}, 0) - {baseline}, {baseline})")


def index_100(current: str, base: str) -> Column:
    """Return the current value as a percentage of the base, or null if either is missing."""
    return expr(f"try_divide({current}, {base}) * 100")


def _clear_filter_context(
    group_cols: Sequence[str], filters: Filters | None, cleared_cols: Collection[str]
) -> tuple[list[str], Filters]:
    remaining_filters = {
        name: allowed
        for name, allowed in (filters or {}).items()
        if name not in cleared_cols
    }
    return [name for name in group_cols if name not in cleared_cols], remaining_filters


def _aggregate_with_baseline(
    sales: DataFrame,
    group_cols: Sequence[str],
    baseline_sales: DataFrame,
    baseline_group_cols: Sequence[str],
    baseline_alias: str,
) -> tuple[DataFrame, DataFrame]:
    return run_concurrently(
        sales.sparkSession,
        lambda: measure(sales, group_cols, "sale_count", "median_prix_m2"),
        lambda: aggregate(
            baseline_sales, baseline_group_cols, **{baseline_alias: median("prix_m2")}
        ),
    )


def year_over_year(
    sales: DataFrame,
    group_cols: Sequence[str],
    years: range,
    filters: Filters | None = None,
) -> DataFrame:
    """Compute `sale_count`, `median_prix_m2`, the prior-year median (`prior_prix_m2`) and `yoy_change`.

    Sales are unioned with a copy shifted forward one year, limited to the calendar's `years`, so an empty prior
    period never falls back to an older one. Whole periods include the prior year's 29 February. At day grain, each
    date is compared with the same date a year earlier, and 29 February with the 28th.
    """
    context_cols = [*group_cols, *(filters or {})]
    next_year = "add_months(date_key, 12)"
    if _DAY_GRAIN_COLUMNS.intersection(context_cols):
        next_year = f"explode(filter(array({next_year}, {next_year} + 1), day -> add_months(day, -12) = date_key))"
    shifted_sales = (
        sales.withColumn("date_key", expr(next_year))
        .filter(f"year(date_key) < {years.stop}")
        .withColumnRenamed("prix_m2", "prior")
    )
    shifted_sales = with_attributes(
        shifted_sales, CALENDAR_ATTRIBUTES.keys() & context_cols
    )
    return aggregate(
        apply_filters(
            sales.unionByName(shifted_sales, allowMissingColumns=True), filters
        ),
        group_cols,
        sale_count=count("prix_m2"),
        median_prix_m2=median("prix_m2"),
        prior_prix_m2=median("prior"),
    ).withColumn("yoy_change", relative_change("median_prix_m2", "prior_prix_m2"))


def base_100_index(
    sales: DataFrame,
    group_cols: Sequence[str],
    filters: Filters | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute `sale_count`, `median_prix_m2`, the median over the full base year (`base_prix_m2`) and `index_100`."""
    base_group_cols, base_filters = _clear_filter_context(
        group_cols, filters, CALENDAR_ATTRIBUTES
    )
    base_sales = apply_filters(sales, {**base_filters, "annee": base_year})
    measures_df, base_df = _aggregate_with_baseline(
        apply_filters(sales, filters),
        group_cols,
        base_sales,
        base_group_cols,
        "base_prix_m2",
    )
    return join_groups(measures_df, base_df, base_group_cols).withColumn(
        "index_100", index_100("median_prix_m2", "base_prix_m2")
    )


def house_share(
    sales: DataFrame, group_cols: Sequence[str], filters: Filters | None = None
) -> DataFrame:
    """Compute `sale_count` and `house_share`, which is null where no house was sold.

    The house count overrides any grouping or filter on `libelle`, so the share can exceed 1 for flats.
    """
    house_count = expr(f"sum(if(libelle = '{HOUSE}', 1, NULL)) AS houses")
    counts_df = (
        apply_filters(sales, filters)
        .groupBy(*group_cols)
        .agg(count("*").alias("sale_count"), house_count)
    )
    if "libelle" in (*group_cols, *(filters or {})):
        house_group_cols, house_filters = _clear_filter_context(
            group_cols, filters, {"libelle"}
        )
        house_counts_df = (
            apply_filters(sales, house_filters)
            .groupBy(*house_group_cols)
            .agg(house_count)
        )
        counts_df = join_groups(
            counts_df.drop("houses"), house_counts_df, house_group_cols
        )
    return counts_df.select(
        *group_cols,
        "sale_count",
        try_divide("houses", "sale_count").alias("house_share"),
    )


def territory_gap(
    sales: DataFrame,
    group_cols: Sequence[str],
    filters: Filters | None = None,
    within: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Compute `sale_count`, `median_prix_m2`, the territory-wide median (`baseline_prix_m2`) and the relative `gap`.

    The territory is all communes, or those sharing the `within` columns of `group_cols`, such as the department.
    Pass the groups to report as `cells` to include those without sales.
    """
    territory_group_cols, territory_filters = _clear_filter_context(
        group_cols, filters, COMMUNE_ATTRIBUTES.keys() - set(within)
    )
    territory_sales = apply_filters(
        drop_null_keys(sales, *within) if within else sales, territory_filters
    )
    filtered_sales = apply_filters(sales, filters)
    measures_df, baseline_df = _aggregate_with_baseline(
        filtered_sales,
        group_cols,
        territory_sales,
        territory_group_cols,
        "baseline_prix_m2",
    )
    if cells is not None:
        measures_df = join_groups(cells, measures_df, group_cols)
    joined_df = join_groups(measures_df, baseline_df, territory_group_cols)
    return joined_df.withColumn(
        "gap", relative_change("median_prix_m2", "baseline_prix_m2")
    )


def report_cells(
    star: Star, sales: DataFrame, group_cols: Sequence[str], filters: Filters | None
) -> DataFrame:
    """Return every combination of `group_cols` values that match their own dimension's filters, even without sales.

    Dimension values come from the dimension table, plus null if a sale has no matching row. Fact column values come
    from the sales, together with their communes. Only the small date and type dimensions are cross-joined.
    """

    def get_distinct_values(
        dimension: DataFrame | None, attributes: Collection[str]
    ) -> DataFrame:
        dimension_filters = {
            name: allowed
            for name, allowed in (filters or {}).items()
            if name in attributes
        }
        sources = [sales] if dimension is None else [sales, dimension]
        projections = [
            apply_filters(df, dimension_filters).select(
                *[name for name in group_cols if name in attributes]
            )
            for df in sources
        ]
        return reduce(DataFrame.union, projections).distinct()

    small_dimensions = [
        (date_dimension, CALENDAR_ATTRIBUTES.keys()),
        (type_dimension, TYPE_ATTRIBUTES.keys()),
    ]
    remaining_cols = set(group_cols).difference(
        *[attributes for _, attributes in small_dimensions]
    )
    if not remaining_cols:
        cells = sales.sparkSession.range(1, numPartitions=1).drop("id")
    else:
        cells = get_distinct_values(
            star.communes if remaining_cols <= COMMUNE_ATTRIBUTES.keys() else None,
            {*remaining_cols, *COMMUNE_ATTRIBUTES},
        )
    for build_dimension, attributes in small_dimensions:
        if attributes & set(group_cols):
            values_array = (
                get_distinct_values(build_dimension(sales), attributes)
                .agg(collect_list(struct("*")))
                .scalar()
            )
            cells = cells.withColumn("_values", values_array).select(
                *cells.columns, inline("_values")
            )
    return cells.select(*group_cols)


def all_measures(
    star: Star,
    group_cols: Sequence[str] = (),
    filters: Filters | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute all eleven measures for each of the `report_cells`, grouped and filtered on any star schema columns.

    Cells without sales have null measures, except that `yoy_change` and `territory_gap` are -1 where a baseline exists.
    """
    input_cols = (
        "date_key",
        "annee",
        "type_bien_key",
        "libelle",
        "valeur_fonciere",
        "surface_bati",
        "prix_m2",
    )
    sales = star.sales(*group_cols, *(filters or {}), *input_cols)
    cells = (
        checkpointed(report_cells(star, sales, group_cols, filters))
        if group_cols
        else None
    )
    measures_df, *comparison_dfs = run_concurrently(
        sales.sparkSession,
        lambda: measure(apply_filters(sales, filters), group_cols, *BASE_MEASURES),
        lambda: year_over_year(
            sales, group_cols, get_calendar_years(sales), filters
        ).select(*group_cols, "prior_prix_m2", "yoy_change"),
        lambda: base_100_index(sales, group_cols, filters, base_year).select(
            *group_cols, "index_100"
        ),
        lambda: house_share(sales, group_cols, filters).select(
            *group_cols, "house_share"
        ),
        lambda: territory_gap(sales, group_cols, filters, cells=cells).select(
            *group_cols, col("gap").alias("territory_gap")
        ),
    )
    measures_df = (
        join_groups(cells, measures_df, group_cols)
        if group_cols
        else measures_df.withColumn("sale_count", expr("nullif(sale_count, 0)"))
    )
    for comparison_df in comparison_dfs:
        measures_df = join_groups(measures_df, comparison_df, group_cols)
    return measures_df
