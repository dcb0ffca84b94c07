"""Exact frequent itemset mining for baskets of any size.

Items below the minimum support are pruned first. Narrow baskets that are identical after pruning
are merged into a single weighted basket.

A narrow basket has a bounded number of items, so it generates a bounded number of pairs per item,
which are generated and aggregated in tasks of bounded size. A wide basket, such as a placeholder
order number containing the whole catalogue, would generate a quadratic number. It is handled by
prefix filtering instead (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins
in data cleaning", 2006):

* Each item is excluded from its ``min_support - 1`` largest baskets. Two items that share
  ``min_support`` baskets still co-occur in the smallest of them, so no frequent pair is missed.
* The candidate pairs are then verified against the few excluded baskets.

Larger itemsets are mined level by level. Within the baskets that contain a frequent itemset (the
prefix), the same pair counting is applied to the items that can still extend it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import lookup_join, star_join
from tallymill.operators.portions import aggregate_small_groups, portioned
from tallymill.operators.ranking import top_per_group
from tallymill.scratch import materialize

MAX_NARROW_BASKET_SIZE = 256

_BASKET_KEYS = ["prefix", "basket"]
_PAIR_KEYS = ["prefix", "first", "second"]
_PAIR_ITEM_COLUMNS = ("first", "second")


@dataclass(frozen=True)
class Baskets:
    """Materialized basket-item rows (``members``) and per-item basket counts (``supports``)."""

    members: DataFrame
    supports: DataFrame
    narrow_width: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        narrow_width: int = MAX_NARROW_BASKET_SIZE,
    ) -> "Baskets":
        """Build baskets from ``df``, dropping nulls and deduplicating items within each basket."""
        non_null = df.filter(all_not_null(basket_col, item_col)).select(
            basket_col, item_col
        )
        members = materialize(
            aggregate_small_groups(non_null.toDF("basket", "item"), ["basket", "item"])
        )
        supports = materialize(
            members.groupBy("item").agg(F.count("*").alias("support"))
        )
        return cls(members, supports, narrow_width)

    def count(self) -> int:
        """Return the number of baskets."""
        return aggregate_small_groups(self.members, ["basket"]).count()

    def item_support(self) -> DataFrame:
        """Return each ``item`` with its ``support``, the number of baskets that contain it."""
        return self.supports

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs (``first`` < ``second``) with ``support`` >= ``min_support``."""
        frequent, _ = _count_pairs(self._pruned(min_support), min_support)
        return frequent.drop("prefix")

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return sorted arrays of two or more ``items`` with ``support`` >= ``min_support``."""
        items = F.concat("prefix", F.array(*_PAIR_ITEM_COLUMNS)).alias("items")
        return union_by_name(
            _mine_levels(self._pruned(min_support), min_support)
        ).select(items, "support")

    def _pruned(self, min_support: int) -> "_Level":
        frequent = self.supports.filter(F.col("support") >= min_support).select("item")
        empty_prefix = F.array().cast(
            f"array<{frequent.schema['item'].dataType.simpleString()}>"
        )
        row_count = self.members.count()
        pruned = lookup_join(
            self.members, frequent, "item", "inner", row_count=row_count
        )
        members = pruned.withColumns({"prefix": empty_prefix, "weight": F.lit(1)})
        return _build_level(members, row_count, self.narrow_width, may_be_wide=True)


@dataclass(frozen=True)
class _Level:
    """Baskets by prefix: narrow ones as weighted arrays, wide ones, if any, as one row per item."""

    narrow: DataFrame
    narrow_pairs: int
    wide: DataFrame | None
    narrow_width: int


def _mine_levels(level: _Level, min_support: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size two, then three, and so on until none remain.

    A first item is only extended if it has at least two frequent pairs, and only with the second
    items of those pairs.
    """
    while True:
        frequent, wide_cooccurrences = _count_pairs(level, min_support)
        yield frequent
        extendable = materialize(
            frequent.groupBy("prefix", "first").count().filter("count > 1")
        )
        if extendable.isEmpty():
            return
        first_items = _explode_first_items(level.narrow).filter(
            "place + 2 < size(items)"
        )
        candidates = lookup_join(
            first_items,
            extendable,
            ["prefix", "first"],
            "inner",
            row_count=level.narrow_pairs,
        )
        cooccurrences = union_by_name(
            [_pair_with_later_items(candidates), *wide_cooccurrences]
        )
        members = lookup_join(
            cooccurrences,
            frequent.select(_PAIR_KEYS),
            _PAIR_KEYS,
            "inner",
            row_count=level.narrow_pairs,
        ).selectExpr(
            "array_append(prefix, first) AS prefix",
            "basket",
            "second AS item",
            "weight",
        )
        (max_row_count,) = frequent.agg(F.sum("support")).first()
        level = _build_level(
            members, max_row_count, level.narrow_width, level.wide is not None
        )


def _build_level(
    members: DataFrame, row_count: int, narrow_width: int, may_be_wide: bool
) -> _Level:
    """Materialize ``(prefix, basket, item, weight)`` rows. Only narrow baskets become arrays."""
    wide = None
    if may_be_wide:
        basket_sizes = aggregate_small_groups(
            members, _BASKET_KEYS, F.count("*").alias("count")
        )
        oversized = materialize(basket_sizes.filter(f"count > {narrow_width}"))
        if not oversized.isEmpty():
            flagged = lookup_join(members, oversized, _BASKET_KEYS)
            wide = materialize(
                flagged.filter("count IS NOT NULL").select(*_BASKET_KEYS, "item")
            )
            members = flagged.filter("count IS NULL")
    items = F.sort_array(F.collect_list("item")).alias("items")
    narrow = materialize(
        portioned(members, _BASKET_KEYS, row_count)
        .groupBy(_BASKET_KEYS)
        .agg(items, F.max("weight").alias("weight"))
        .filter("size(items) > 1")
        .groupBy("prefix", "items")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
    )
    pair_count = (
        narrow.selectExpr("sum(size(items) * (size(items) - 1L) DIV 2)").first()[0] or 0
    )
    return _Level(
        portioned(narrow, _BASKET_KEYS, pair_count), pair_count, wide, narrow_width
    )


def _count_pairs(level: _Level, min_support: int) -> tuple[DataFrame, list[DataFrame]]:
    """Return the materialized frequent pairs and a superset of their wide-basket co-occurrences.

    A co-occurrence is a ``(prefix, basket, first, second, weight)`` row: one pair in one basket.
    """
    is_frequent = F.col("support") >= min_support
    narrow_cooccurrences = _pair_with_later_items(_explode_first_items(level.narrow))
    if level.wide is None:
        return materialize(_support(narrow_cooccurrences).filter(is_frequent)), []

    excluded = _select_largest_baskets(level.wide, min_support - 1)
    remaining = materialize(
        level.wide.join(excluded, [*_BASKET_KEYS, "item"], "left_anti")
    )
    observed = _generate_tiled_cooccurrences(remaining, level.narrow_width).withColumn(
        "weight", F.lit(1)
    )
    partial_supports = materialize(
        _support(union_by_name([narrow_cooccurrences, observed]))
    )
    candidates = _find_candidate_pairs(partial_supports, excluded, min_support)
    verified = _verify_cooccurrences(candidates, level.wide).withColumn(
        "weight", F.lit(1)
    )
    counts = union_by_name(
        [candidates.select(*_PAIR_KEYS, F.col("support").alias("weight")), verified]
    )
    frequent = _support(counts).filter(is_frequent)
    return materialize(frequent), [observed, verified]


def _explode_first_items(narrow: DataFrame) -> DataFrame:
    return narrow.select("*", F.posexplode("items").alias("place", "first"))


def _pair_with_later_items(first_items: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return first_items.select(
        *_BASKET_KEYS, "first", F.explode(later_items).alias("second"), "weight"
    )


def _support(meetings: DataFrame) -> DataFrame:
    return aggregate_small_groups(
        meetings, _PAIR_KEYS, F.sum("weight").alias("support")
    )


def _select_largest_baskets(wide: DataFrame, count: int) -> DataFrame:
    """Return each item's rows in the ``count`` largest baskets that contain it."""
    largest_first = [F.desc("width"), "basket"]
    ranked = top_per_group(
        _with_basket_size(wide), ["prefix", "item"], largest_first, count, "place"
    )
    return materialize(ranked.select(*_BASKET_KEYS, "item"))


def _generate_tiled_cooccurrences(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate co-occurrences for the prefix-filtered wide baskets, tiling each across tasks."""
    with_size = _with_basket_size(members)
    num_tiles = F.ceil(F.col("width") / tile_size)
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    first_items = with_size.select(
        *_BASKET_KEYS, item_tile.alias("tile"), F.col("item").alias("first")
    )
    second_items = with_size.select(
        *_BASKET_KEYS, all_tiles.alias("tile"), F.col("item").alias("second")
    )
    pairs = first_items.join(second_items.hint("merge"), [*_BASKET_KEYS, "tile"])
    return pairs.filter("first < second").drop("tile")


def _find_candidate_pairs(
    pairs: DataFrame, excluded: DataFrame, min_support: int
) -> DataFrame:
    """Return potentially frequent pairs with the ``unchecked`` baskets excluded for either item."""
    basket_lists = excluded.groupBy("prefix", "item").agg(F.collect_list("basket"))
    lookups = (
        (basket_lists.toDF("prefix", side, f"{side}_withheld"), ["prefix", side])
        for side in _PAIR_ITEM_COLUMNS
    )
    unchecked = F.array_union(
        *(F.coalesce(f"{side}_withheld", F.array()) for side in _PAIR_ITEM_COLUMNS)
    )
    joined = star_join(pairs, lookups, pairs.count())
    candidates = joined.select(*_PAIR_KEYS, "support", unchecked.alias("unchecked"))
    return materialize(
        candidates.filter(F.col("support") + F.size("unchecked") >= min_support)
    )


def _verify_cooccurrences(candidates: DataFrame, wide: DataFrame) -> DataFrame:
    """Return a co-occurrence for each unchecked basket that contains both items of a pair."""
    probes = candidates.select(*_PAIR_KEYS, F.explode("unchecked").alias("basket"))
    verified = probes
    for side in _PAIR_ITEM_COLUMNS:
        members = wide.withColumnRenamed("item", side)
        verified = lookup_join(
            verified, members, [*_BASKET_KEYS, side], "inner", keys_like=probes
        )
    return materialize(verified)


def _with_basket_size(members: DataFrame) -> DataFrame:
    return lookup_join(
        members,
        members.groupBy(_BASKET_KEYS).agg(F.count("*").alias("width")),
        _BASKET_KEYS,
    )
