"""Business reference data: country names, region groups and value tiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.labels import classify, fill_null, recode, assign_tier
from tallymill.functions.text import ascii_lower, trim_to_null

# Default for web orders with a null category.
UNKNOWN_CATEGORY = "Unknown"

# Country codes that order cleaning expands to full names.
COUNTRY_NAMES = {
    "US": "United States",
    "UK": "United Kingdom",
    "FR": "France",
    "CA": "Canada",
    "DE": "Germany",
}

# Value tier labels, and the minimum amounts for the top two tiers.
HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"
TIER_THRESHOLDS = {HIGH_VALUE: 300, MEDIUM_VALUE: 100}

# Countries in each region group, using the reseller export's usual spellings.
REGION_GROUPS = {
    "North America": ("USA", "Canada"),
    "Europe": ("UK", "Germany", "France"),
}
OTHER_REGION = "Other"

# COUNTRY_NAMES and REGION_GROUPS spell countries differently. The mappings below reconcile them:
# standard names with their aliases, and the region groups using those standard names.
COUNTRY_ALIASES = {
    "United States": ("US", "USA"),
    "United Kingdom": ("UK",),
    "France": ("FR",),
    "Canada": ("CA",),
    "Germany": ("DE",),
}
STANDARD_REGION_GROUPS = {
    "North America": ("United States", "Canada"),
    "Europe": ("United Kingdom", "Germany", "France"),
}


def filled_category(category: ColumnOrName) -> Column:
    """Replace a null category with ``Unknown``."""
    return fill_null(category, UNKNOWN_CATEGORY)


def country_name(country: ColumnOrName) -> Column:
    """Expand country codes to full names. Matching is exact, with no trimming or case folding."""
    return recode(country, COUNTRY_NAMES)


def value_tier(amount: ColumnOrName) -> Column:
    """Return the amount's value tier. Null amounts map to ``Low Value``."""
    return assign_tier(amount, TIER_THRESHOLDS, LOW_VALUE)


def region_group(country: ColumnOrName) -> Column:
    """Return the region group for a country as spelled in the reseller export."""
    return classify(country, REGION_GROUPS, OTHER_REGION)


def standard_country(
    country: ColumnOrName, spellings: Mapping[str, Sequence[str]] = COUNTRY_ALIASES
) -> Column:
    """Standardize a country name, ignoring padding and ASCII case. Unknown names are trimmed."""
    country = trim_to_null(country)
    lowercase_spellings = {
        name: [spelling.lower() for spelling in (name, *aliases)]
        for name, aliases in spellings.items()
    }
    return classify(ascii_lower(country), lowercase_spellings, country)


def standard_region_group(country: ColumnOrName) -> Column:
    """Return the region group for a standard country name."""
    return classify(country, STANDARD_REGION_GROUPS, OTHER_REGION)
