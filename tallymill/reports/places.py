"""Standardize and impute reseller addresses using other resellers in the same area.

Cleaning runs on distinct addresses and their row counts, so even a heavily skewed city with a
third of all resellers is processed as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.labels import all_matches
from tallymill.functions.text import simplified, trim_to_null
from tallymill.functions.vocabulary import COUNTRY_ALIASES, standard_country
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import lookup_join
from tallymill.operators.spelling import one_edit_neighbours
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

# Standard country aliases, extended with the local names and codes found in reseller data.
LOCAL_COUNTRY_SPELLINGS = {
    **COUNTRY_ALIASES,
    "United Kingdom": ("UK", "GB"),
    "Germany": ("DE", "Deutschland"),
    "Brazil": ("Brasil",),
}

# A spelling that occurs once is treated as a typo of any more frequent one at edit distance 1.
# For each extra occurrence, the other must occur this many times, or they count as distinct places.
_USES_PER_REPEAT_LIMIT = 10
# Short names of different places often differ by one letter. For each character below this
# length, the count required of the more frequent spelling is multiplied by the penalty.
MIN_FUZZY_MATCH_LENGTH = 5
TYPO_PENALTY_PER_CHARACTER = 4
# A missing value is imputed when more than this share of the other resellers in the area agree.
MIN_AGREEMENT_RATIO = 2 / 3

CITY = "city"
STATE = "state_province"
COUNTRY = "country"

# The address fields that define an area. Given several areas, an address is matched within the
# first one for which it has no null fields.
Area = Sequence[str]
_GLOBAL_AREA: Area = ()


def reseller_place_name_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reseller row with its cleaned city, state and country alongside the raw values.

    Case and punctuation variants, and rare spellings one edit away from a common one in the same
    area, are replaced with the common spelling. A missing state or country is imputed from other
    resellers in the city or state, if they agree. ``changes`` lists the corrections to each row.
    """
    raw_resellers = open_tables(spark, source)["reseller_csv"].selectExpr(
        "resellerkey",
        "reseller",
        "city AS raw_city",
        "state_province AS raw_state_province",
        "country_region AS raw_country",
    )
    # Wrapping the fields in a struct makes the final join null-safe.
    address = F.struct(
        trim_to_null("raw_city").alias(CITY),
        trim_to_null("raw_state_province").alias(STATE),
        standard_country("raw_country", LOCAL_COUNTRY_SPELLINGS).alias(COUNTRY),
    )
    resellers = raw_resellers.withColumn("address", address)

    addresses = materialize(
        resellers.groupBy("address").count().select("*", "address.*")
    )
    addresses = _standardize_spelling(
        addresses, COUNTRY, [_GLOBAL_AREA], correct_slips=False
    )
    addresses = _impute_missing_part(addresses, COUNTRY, [[STATE], [CITY]])
    addresses = _standardize_spelling(addresses, STATE, [[COUNTRY], _GLOBAL_AREA])
    addresses = _standardize_spelling(
        addresses, CITY, [[STATE, COUNTRY], [STATE], [COUNTRY]]
    )
    addresses = _impute_missing_part(addresses, STATE, [[CITY, COUNTRY], [CITY]])
    return lookup_join(resellers, addresses, "address").select(
        *raw_resellers.columns, CITY, STATE, COUNTRY, _list_changes().alias("changes")
    )


def _standardize_spelling(
    addresses: DataFrame, field: str, areas: Sequence[Area], correct_slips: bool = True
) -> DataFrame:
    """Standardize ``field`` to its most frequent spelling within each address's area."""
    spelling = F.col("written")
    is_single_case = spelling.isin(F.upper(spelling), F.lower(spelling))
    canonical = F.min_by(spelling, F.struct(-F.col("uses"), is_single_case, spelling))
    spellings = (
        _count_spellings(addresses, field, areas)
        .groupBy("area", simplified(spelling).alias("key"))
        .agg(
            F.struct((-F.sum("uses")).alias("rarity"), canonical.alias("usual")).alias(
                "choice"
            )
        )
        .filter(all_not_null("key"))
    )
    if correct_slips:
        spellings = _correct_typos(materialize(spellings))
    keyed_addresses = _with_area(addresses, areas).withColumn("key", simplified(field))
    joined = lookup_join(keyed_addresses, spellings, ["area", "key"])
    return materialize(
        joined.withColumn(field, F.coalesce("choice.usual", field)).select(
            addresses.columns
        )
    )


def _correct_typos(spellings: DataFrame) -> DataFrame:
    """Replace each typo's ``choice`` with that of the most frequent spelling one edit away."""
    count = -F.col("choice.rarity")
    neighbour_count = -F.col("neighbour.rarity")
    length_deficit = F.greatest(MIN_FUZZY_MATCH_LENGTH - F.length("key"), F.lit(0))
    neighbour_score = neighbour_count / F.pow(
        F.lit(TYPO_PENALTY_PER_CHARACTER), length_deficit
    )
    typos = one_edit_neighbours(spellings, ["area"], "key", "choice").filter(
        (neighbour_score > count)
        & (neighbour_score >= (count - 1) * _USES_PER_REPEAT_LIMIT)
    )
    candidates = union_by_name(
        [spellings, typos.selectExpr("area", "key", "neighbour AS choice")]
    )
    return candidates.groupBy("area", "key").agg(F.min("choice").alias("choice"))


def _impute_missing_part(
    addresses: DataFrame, field: str, areas: Sequence[Area]
) -> DataFrame:
    """Fill a null ``field`` with the area's mode if its share exceeds ``MIN_AGREEMENT_RATIO``."""
    area_modes = (
        _count_spellings(addresses, field, areas)
        .groupBy("area")
        .agg(
            F.max_by("written", "uses").alias("usual"),
            F.expr("max(uses) / sum(uses) AS share"),
        )
        .filter(F.col("share") > MIN_AGREEMENT_RATIO)
    )
    joined = lookup_join(_with_area(addresses, areas), area_modes, "area")
    return materialize(
        joined.withColumn(field, F.coalesce(field, "usual")).select(addresses.columns)
    )


def _count_spellings(
    addresses: DataFrame, field: str, areas: Sequence[Area]
) -> DataFrame:
    """Count resellers per ``area`` and spelling (``written``) of ``field``."""
    exploded_areas = F.explode(F.array(*map(_area_key, areas))).alias("area")
    occurrences = addresses.select(
        exploded_areas, F.col(field).alias("written"), "count"
    ).dropna()
    return occurrences.groupBy("area", "written").agg(F.sum("count").alias("uses"))


def _with_area(addresses: DataFrame, areas: Sequence[Area]) -> DataFrame:
    return addresses.withColumn("area", F.coalesce(*map(_area_key, areas)))


def _area_key(area: Area) -> Column:
    """Build a string key for an address's area, or null if any of the area's fields is null."""
    parts = (
        part for field in area for part in (F.lit(f"/{field}="), simplified(field))
    )
    return F.concat(F.lit("world"), *parts)


def _list_changes() -> Column:
    changes = {}
    for field in (CITY, STATE, COUNTRY):
        original = trim_to_null(f"raw_{field}")
        changes[f"{field}_respelled"] = original != F.col(field)
        changes[f"{field}_filled"] = original.isNull() & F.isnotnull(field)
    return all_matches(changes)
