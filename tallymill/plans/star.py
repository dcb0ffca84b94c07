"""The sales star schema: one fact table of sales lines and four dimension tables.

The exports enforce no key constraints. A line with a null or unmatched key gets null attributes,
and duplicate dimension keys cause join fan-out. :mod:`tallymill.audits.keys` measures both.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import profit
from tallymill.operators.joins import prefilter_by_keys, star_join
from tallymill.operators.ranking import first_per_group
from tallymill.operators.sizing import repartition_small_scan, materialize_if_large
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import Tables, open_tables

WEIGHT_COLUMN = "copies"


@dataclass(frozen=True)
class Dimension:
    """A dimension table in the star schema.

    ``attributes`` maps output column names to source column names. ``key_offset`` is added to the
    dimension key to get the fact table's foreign key.
    """

    table: str
    key: str
    attributes: Mapping[str, str]
    key_offset: int = 0

    def fact_key(self) -> Column:
        """Return the dimension key, offset to match the fact table's foreign key."""
        if not self.key_offset:
            return F.col(self.key)
        return F.try_add(self.key, F.lit(self.key_offset))

    def rows(self, tables: Tables) -> DataFrame:
        """Return the dimension with output column names, ready to join to the fact on ``key``."""
        columns = (
            F.col(source_name).alias(alias)
            for alias, source_name in self.attributes.items()
        )
        return tables[self.table].select(self.fact_key().alias(self.key), *columns)


PRODUCT = Dimension(
    "dim_product", "productkey", {"Product": "product", "ProductCategory": "category"}
)
# Territory keys are 0-based in the region export and 1-based in the sales export.
REGION = Dimension(
    "dim_region",
    "salesterritorykey",
    {"Region": "region", "Country": "country"},
    key_offset=1,
)
RESELLER = Dimension("dim_reseller", "resellerkey", {"Reseller": "reseller"})
SALESPERSON = Dimension(
    "dim_salesperson", "employeekey", {"Salesperson": "salesperson"}
)
DIMENSIONS = (PRODUCT, REGION, RESELLER, SALESPERSON)

# Output names of the fact columns in the enriched table.
LINE_COLUMNS = ("SalesOrderNumber", "OrderDate", "Quantity", "Sales", "Cost")
# Fact columns required for enrichment.
FACT_COLUMNS = (
    *map(str.lower, LINE_COLUMNS),
    *(dimension.key for dimension in DIMENSIONS),
)
# Schema of the enriched table, assuming the inputs have their declared types.
ENRICHED_TYPES = {
    **{name: SCHEMAS["fact_sales"][name.lower()] for name in LINE_COLUMNS},
    "Profit": "decimal(18,2)",
    **{name: "string" for dimension in DIMENSIONS for name in dimension.attributes},
}


def enrich(
    lines: DataFrame, tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add profit to sales lines and replace foreign keys with dimension attributes."""
    fact = lines.select(*map(str.lower, LINE_COLUMNS), *(dim.key for dim in dimensions))
    joined = star_join(
        repartition_small_scan(fact),
        ((dim.rows(tables), dim.key) for dim in dimensions),
    )
    return joined.select(
        *(F.col(name.lower()).alias(name) for name in LINE_COLUMNS),
        profit().alias("Profit"),
        *(name for dim in dimensions for name in dim.attributes),
    )


def prune_dimensions(lines: DataFrame, tables: Tables) -> Tables:
    """Return the dimensions, filtering any that are larger than the batch to the batch's keys.

    A stream would otherwise shuffle every large dimension in full for each micro-batch.
    """

    def prune(dimension: Dimension) -> DataFrame:
        table = tables[dimension.table].withColumn("_key", dimension.fact_key())
        keyed_lines = lines.withColumn("_key", F.col(dimension.key))
        return prefilter_by_keys(table, keyed_lines, "_key").drop("_key")

    return open_tables(tables.spark, {dim.table: prune(dim) for dim in DIMENSIONS})


def deduplicate_dimension(dimension: Dimension, tables: Tables) -> DataFrame:
    """Keep the first row per dimension key, ordered by attributes ascending with nulls last."""
    sort_order = [F.asc_nulls_last(name) for name in dimension.attributes.values()]
    return first_per_group(tables[dimension.table], [dimension.key], sort_order)


def min_attribute_per_key(
    dimension: Dimension, tables: Tables, attribute: str
) -> DataFrame:
    """Return the minimum non-null ``attribute`` per key, with keys offset to match the fact."""
    grouped = tables[dimension.table].groupBy(dimension.fact_key().alias(dimension.key))
    return materialize_if_large(grouped.agg(F.min(attribute).alias(attribute)))


def weighted_lines(
    lines: DataFrame, tables: Tables, attributes: Collection[str]
) -> DataFrame:
    """Add the requested attributes to sales lines, with a weight for their join fan-out.

    Totals weighted by ``copies`` equal totals over :func:`enrich` but are much cheaper to compute.
    Duplicate rows are counted instead of generated, and a dimension with no requested attributes
    is reduced to its few duplicate keys, which avoids shuffling the fact table.
    """
    lookups = []
    for dimension in DIMENSIONS:
        selected_attributes = [
            name for name in dimension.attributes if name in attributes
        ]
        counts = (
            dimension.rows(tables).groupBy(dimension.key, *selected_attributes).count()
        )
        if not selected_attributes:
            counts = counts.filter("count > 1")
        counts = materialize_if_large(
            counts.withColumnRenamed("count", dimension.table)
        )
        lookups.append((counts, dimension.key))
    fanout_factors = [F.coalesce(dimension.table, F.lit(1)) for dimension in DIMENSIONS]
    joined = star_join(lines, lookups)
    return joined.select(
        *lines.columns, *attributes, prod(fanout_factors).alias(WEIGHT_COLUMN)
    )


def weighted_sum(amount: Column) -> Column:
    """Sum ``amount`` weighted by ``copies``, which equals its sum over the enriched rows."""
    return F.sum(amount * F.col(WEIGHT_COLUMN))
