"""Reseller geography."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.vocabulary import region_group
from tallymill.operators.joins import lookup_join

ADDRESS_COLUMNS = (
    "resellerkey",
    "reseller",
    "businesstype",
    "city",
    "state_province",
    "country_region",
)

# Published reseller tables use the source export's names for these two columns.
OUTPUT_COLUMN_NAMES = {
    "state_province": "state-province",
    "country_region": "country-region",
}


def match_territories(
    resellers: DataFrame,
    regions: DataFrame,
    reseller_column: str = "city",
    region_column: str = "country",
) -> DataFrame:
    """Left join resellers to territories: one row per match, or one row with nulls if unmatched.

    By default the reseller's city is joined to the territory's country, so only resellers in
    city-states match.
    """
    return lookup_join(
        resellers,
        regions.withColumn(reseller_column, F.col(region_column)),
        reseller_column,
    )


def reseller_geography(
    resellers: DataFrame,
    regions: DataFrame,
    reseller_column: str = "city",
    region_column: str = "country",
) -> DataFrame:
    """Return reseller addresses with their region group, repeated for each matching territory.

    No territory columns are published, so the join's only visible effect is duplicate rows.
    Countries are grouped by their raw spelling. The standardized reseller report avoids both.
    """
    joined = match_territories(
        resellers, regions.select(region_column), reseller_column, region_column
    )
    result = joined.select(
        *ADDRESS_COLUMNS, region_group("country_region").alias("region_group")
    )
    return result.withColumnsRenamed(OUTPUT_COLUMN_NAMES)
