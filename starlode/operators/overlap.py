"""Find overlapping basket pairs without a full self-join on high-frequency items.

Both searches use a filter-and-verify approach. The filter joins baskets only on their rarer items
(prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006; Xiao, Wang, Lin and Yu, WWW 2008)
and provably has no false negatives. ``common_items`` then intersects the candidate pairs.

Entries must include ``n_items``, the basket size, and ``frequency``, an upper bound on the number
of baskets containing the item. They are read several times, so callers should materialize them.
Pairs have ``id_1``, ``id_2`` and the basket sizes ``n_1 <= n_2``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.baskets import basket_sizes, with_basket_sizes
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import materialize, measure
from starlode.plans.ranking import number_rows_by_slice, top_per_group
from starlode.plans.skew import repartition_for_fan_out, skew_join, tiled_join

SIZED_PAIR = ("id_1", "id_2", "n_1", "n_2")

# Frequency above which an item is popular, and the maximum popular items listed per basket.
POPULAR_ABOVE = 64
MAX_LISTED = 200

# Baskets with more items than this are sorted in slices.
SLICED_ABOVE = 100_000
_SLICES_PER_FREQUENCY = 1_024

# Approximate maximum number of items per page when intersecting baskets.
PAGE_ITEMS = 64

# Filters relax thresholds by this factor so that rounding errors cannot drop a valid pair.
_SLACK = 1 - 1e-9


def order_pairs_by_size(pairs: DataFrame) -> DataFrame:
    """Swap the sides of each pair where needed so that ``(n_1, id_1) <= (n_2, id_2)``."""
    is_ordered = _side_struct(1) <= _side_struct(2)
    swap_map = {"id_1": "id_2", "id_2": "id_1", "n_1": "n_2", "n_2": "n_1"}
    return pairs.withColumns(
        {
            name: F.when(is_ordered, F.col(name)).otherwise(F.col(swap_map[name]))
            for name in swap_map
        }
    )


def _side_struct(side: int) -> Column:
    return F.struct(F.col(f"n_{side}").alias("n"), F.col(f"id_{side}").alias("id"))


def with_pair_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add basket sizes to id pairs (0 for unknown baskets) and put the smaller basket first."""
    for side in (1, 2):
        side_sizes = sizes.select("basket_id", "n_items").toDF(
            f"id_{side}", f"n_{side}"
        )
        pairs = skew_join(pairs, side_sizes, f"id_{side}", "left")
    return order_pairs_by_size(pairs.fillna(0, ["n_1", "n_2"]))


def common_items(
    pairs: DataFrame,
    entries: DataFrame,
    within: Sequence[str] = (),
    value: str | None = None,
) -> DataFrame:
    """Return one row per pair and shared ``item``, with each side's ``value`` if specified."""
    array_cols = ["item", *([f"{value}_1", f"{value}_2"] if value else [])]
    shared_pages = common_item_pages(pairs, entries, within, value)
    return shared_pages.select(
        *pairs.columns, F.inline(F.arrays_zip(*array_cols)).alias(*array_cols)
    )


def common_item_pages(
    pairs: DataFrame,
    entries: DataFrame,
    within: Sequence[str] = (),
    value: str | None = None,
) -> DataFrame:
    """Return ``common_items`` as parallel arrays; ``is_whole`` flags a complete intersection.

    Each basket's items are hash-partitioned into pages, which are maps of bounded size. Most
    baskets have one page. Each page of the smaller basket joins only the pages of the larger one
    that its items hash to, so the cost of a pair is bounded by its smaller basket.
    """
    item_map = F.map_from_entries(
        F.collect_list(F.struct("item", value or F.lit(True)))
    )
    page = _page_number(F.col("item"), "n_items").alias("page")
    # Filter nulls here: a join would add the check to only one branch, preventing shuffle reuse.
    pages = (
        entries.groupBy(*within, "basket_id", page)
        .agg(item_map)
        .filter("page IS NOT NULL")
    )

    def is_on_page(item: Column, _: Column) -> Column:
        return _page_number(item, "n_2") == F.col("page")

    is_multi_page = F.col("n_2") > PAGE_ITEMS
    target_pages = F.array_distinct(
        F.transform(F.map_keys("cells_1"), lambda item: _page_number(item, "n_2"))
    )
    probe_pages = (
        skew_join(
            pairs,
            pages.drop("page").toDF(*within, "id_1", "cells_1"),
            [*within, "id_1"],
        )
        .withColumn(
            "page",
            F.explode(F.when(is_multi_page, target_pages).otherwise(F.array(F.lit(0)))),
        )
        .withColumn(
            "cells_1",
            F.when(is_multi_page, F.map_filter("cells_1", is_on_page)).otherwise(
                F.col("cells_1")
            ),
        )
    )
    page_key = [*within, "id_2", "page"]
    shared_items = F.array_intersect(F.map_keys("cells_2"), F.map_keys("cells_1"))
    value_exprs = [
        f"transform(item, own -> cells_{side}[own]) AS {value}_{side}"
        for side in (1, 2)
    ]
    return (
        skew_join(probe_pages, pages.toDF(*page_key, "cells_2"), page_key)
        .withColumn(
            "item",
            F.explode(F.filter(F.array(shared_items), lambda items: F.size(items) > 0)),
        )
        .withColumn("is_whole", ~is_multi_page & (F.col("n_1") <= PAGE_ITEMS))
        .select(
            *pairs.columns,
            "is_whole",
            "item",
            *map(F.expr, value_exprs if value else []),
        )
    )


def _page_number(item: Column, size: str) -> Column:
    # Page counts are powers of two so that the pages of two large baskets align.
    log2_pages = F.ceil(F.log2(F.greatest(F.col(size) / PAGE_ITEMS, F.lit(1))))
    return F.pmod(F.xxhash64(item), F.pow(2, log2_pages).cast("long"))


def single_page_overlaps(entries: DataFrame, min_shared: int, value: str) -> DataFrame:
    """Return both sides' values of shared items for pairs where either basket ``is_plain``.

    A plain basket fits in one page and has no popular items. Each of its items yields one row with
    the rest of that item's posting list, sorted with plain baskets first. These rows are bounded
    and cover its full overlap with those baskets, so its pairs are built within one row and never
    shuffled. Self-pairs are included. Pairs need ``min_shared`` items and an ``is_wanted`` side.
    """
    current = F.col("own")
    posting_exprs = [
        "NOT is_plain AS is_busy",
        "basket_id AS id",
        f"{value} AS value",
        "is_wanted",
    ]
    remaining_postings = F.filter(
        F.slice("holders", F.col("place") + 1, POPULAR_ABOVE),
        lambda other: current.is_wanted | other.is_wanted,
    )
    postings = (
        entries.filter(F.col("frequency") <= POPULAR_ABOVE)
        .repartition("item")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct(*map(F.expr, posting_exprs)))).alias(
                "holders"
            )
        )
        .select("holders", F.posexplode("holders").alias("place", "own"))
        .filter(~current.is_busy)
        .select("own", remaining_postings.alias("later"))
        .selectExpr(
            "own.id AS id_1", "own.value", "later.id AS ids", "later.value AS others"
        )
    )
    value_pairs = F.transform(
        F.collect_list(F.struct("ids", "value", "others")),
        lambda row: F.zip_with(
            row.ids,
            row.others,
            lambda id_2, value_2: F.struct(
                id_2.alias("id"), row.value.alias("x"), value_2.alias("y")
            ),
        ),
    )
    run_boundaries = "filter(sequence(0, size(met)), n -> NOT get(met, n - 1).id <=> get(met, n).id) AS cuts"
    runs = F.zip_with(
        "cuts",
        F.slice("cuts", 2, F.size("cuts")),
        lambda start, end: F.when(
            end - start >= min_shared, F.slice("met", start + 1, end - start)
        ),
    )
    return (
        repartition_for_fan_out(postings, ["id_1"])
        .groupBy("id_1")
        .agg(F.sort_array(F.flatten(value_pairs)).alias("met"))
        .selectExpr("*", run_boundaries)
        .select("id_1", F.explode(F.array_compact(runs)).alias("run"))
        .selectExpr(
            "id_1", "run[0].id AS id_2", f"run.x AS {value}_1", f"run.y AS {value}_2"
        )
    )


def compute_pair_measures(
    pairs: DataFrame,
    entries: DataFrame,
    measures: Sequence[Column],
    value: str | None = None,
) -> DataFrame:
    """Add basket sizes and ``measures``, aggregated over ``common_items``, to id pairs.

    Expects entries without ``n_items``. Only baskets referenced by ``pairs`` are kept, and
    duplicate pairs are compared once. Measures are null for pairs with no shared items.
    """
    requested_ids = pairs.select(
        F.explode(F.array("id_1", "id_2")).alias("basket_id")
    ).distinct()
    requested_entries = materialize(
        with_basket_sizes(skew_join(entries, requested_ids, "basket_id", "semi"))
    )
    sized_pairs = with_pair_sizes(pairs, basket_sizes(requested_entries))
    shared_items = common_items(
        sized_pairs.select(*SIZED_PAIR).distinct(), requested_entries, value=value
    )
    return skew_join(
        sized_pairs,
        shared_items.groupBy("id_1", "id_2").agg(*measures),
        ["id_1", "id_2"],
        "left",
    )


def with_item_frequency(entries: DataFrame) -> DataFrame:
    """Add ``frequency``, the number of baskets containing the item, to each entry."""
    return skew_join(entries, item_frequencies(entries), "item")


def item_frequencies(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each item."""
    return entries.groupBy(*within, "item").agg(F.count("*").alias("frequency"))


def overlap_candidates(
    entries: DataFrame,
    min_shared: int,
    within: Sequence[str] = (),
    wanted: Column | None = None,
) -> DataFrame:
    """Return a superset of the pairs with at least ``min_shared`` shared items.

    Each basket's prefix excludes up to ``min_shared - 1`` of its most popular items. The rarest
    item shared by a qualifying pair is therefore in both prefixes, and the pair joins on it. A
    pair is kept if its matches plus the possible overlap of excluded items reach ``min_shared``.

    If that item is itself popular, most baskets containing it share nothing else. Light baskets
    then join on a two-item key (a wedge). Only heavy baskets, which have more wedges than
    neighbors, join on single items (degree ordering: Chiba and Nishizeki, SIAM J. Comput. 1985).

    Baskets are paired only if their ``within`` columns match. ``wanted`` is a predicate that must
    be constant per basket; it limits the search to pairs where at least one side satisfies it.
    """
    blocking_keys, join_bounds = _build_blocking_keys(entries, min_shared, within)
    is_wanted = F.lit(True) if wanted is None else wanted
    is_probe = F.when(F.col("is_crowd"), ~F.col("is_light")).otherwise(is_wanted)
    join_key = [*within, "point"]
    basket_cols = ["basket_id", "n_items", "n_held", "mask", is_wanted]
    left = blocking_keys.filter(is_probe).select(*join_key, *basket_cols, "n_met")
    right = blocking_keys.select(*join_key, *basket_cols, is_probe)
    matches = tiled_join(
        left.toDF(*join_key, "id_1", "n_1", "held_1", "mask_1", "wanted_1", "n_met"),
        right.toDF(*join_key, "id_2", "n_2", "held_2", "mask_2", "wanted_2", "leads"),
        join_key,
        **join_bounds,
    ).filter("(id_1 < id_2 OR NOT leads) AND id_1 != id_2 AND (wanted_1 OR wanted_2)")
    return (
        order_pairs_by_size(matches)
        .groupBy(*within, *SIZED_PAIR)
        .agg(
            F.expr(
                "sum(n_met) + max(if(mask_1 & mask_2 = 0, 0, least(held_1, held_2))) AS bound"
            )
        )
        .filter(F.col("bound") >= min_shared)
        .drop("bound")
    )


def _build_blocking_keys(
    entries: DataFrame, min_shared: int, within: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return each basket's blocking keys (``point``, a hash of ``n_met`` items) and join bounds.

    ``mask`` is a bitmask of the basket's popular items, so baskets with disjoint masks share no
    popular item. ``is_crowd`` flags keys that consist of a single popular item.
    """
    basket_key = [*within, "basket_id"]
    max_excluded = min(min_shared - 1, MAX_LISTED)
    popular_entries = entries.filter(F.col("frequency") > POPULAR_ABOVE)
    n_popular = F.count("*")
    is_complete = n_popular <= MAX_LISTED
    is_light = F.lit(min_shared > 1) & is_complete & (n_popular <= F.avg("frequency"))
    ranked_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"]
    popular_lists = (
        top_per_group(
            popular_entries, basket_key, [F.desc("frequency"), "item"], MAX_LISTED + 1
        )
        .groupBy(*basket_key)
        .agg(
            F.when(is_light, ranked_items)
            .otherwise(F.slice(ranked_items, 1, max_excluded))
            .alias("listed"),
            is_light.alias("is_light"),
            F.expr(
                f"if(count(*) > {MAX_LISTED}, -1, bit_or(shiftleft(1L, hash(item)))) AS mask"
            ),
            F.max(F.when(F.col("place") > max_excluded, F.col("frequency"))).alias(
                "most_offered"
            ),
        )
    )
    (popular_lists, metrics), n_entries = run_concurrently(
        entries.sparkSession,
        lambda: measure(popular_lists, most=F.max("most_offered")),
        entries.count,
    )

    # A prefix item forms a wedge with each more popular item that could be the second shared item.
    rank, start = F.col("place"), max(max_excluded, 1)
    second_items = F.slice(
        "listed", start, F.when(F.col("is_light") & (rank > 0), rank - start)
    )
    wedge_hashes = F.transform(
        second_items, lambda second_item: F.xxhash64("item", second_item)
    )
    key_hashes = F.array_prepend(
        F.coalesce(wedge_hashes, F.array()), F.xxhash64("item")
    )
    blocking_keys = (
        skew_join(entries.filter("frequency > 1"), popular_lists, basket_key, "left")
        .withColumn(
            "place", F.zeroifnull(F.array_position("listed", F.col("item"))).cast("int")
        )
        .filter(~rank.between(1, max_excluded))
        .select("*", F.posexplode(key_hashes).alias("position", "point"))
        .withColumns(
            {
                "n_met": F.least(F.col("position") + 1, F.lit(2)),
                "is_crowd": (F.col("position") == 0)
                & (F.col("frequency") > POPULAR_ABOVE),
                "n_held": F.least(
                    F.zeroifnull(F.array_size("listed")), F.lit(max_excluded)
                ),
                "mask": F.zeroifnull("mask"),
            }
        )
    )
    return blocking_keys, {
        "rows": n_entries,
        "most_per_key": metrics["most"] or POPULAR_ABOVE,
    }


def jaccard_candidates(
    entries: DataFrame, threshold: float, wanted: Column | None = None
) -> DataFrame:
    """Return a superset of the pairs with a Jaccard similarity of at least ``threshold``.

    With each basket's items ordered from rare to popular, ``rest`` is the length of the suffix
    starting at an item. At a pair's first shared item, both suffixes must cover the required
    overlap. This prunes each basket's most popular items and pairs of very different sizes.
    Items that occur in only one basket may be omitted from the entries. ``wanted`` limits the
    search as in ``overlap_candidates``.
    """
    frequency_tier = F.floor(4 * F.log2("frequency")) * _SLICES_PER_FREQUENCY
    popular_first = -(
        frequency_tier + F.pmod(F.xxhash64("item"), F.lit(_SLICES_PER_FREQUENCY))
    )
    slice_key = F.when(F.col("n_items") > SLICED_ABOVE, popular_first)
    min_overlap_ratio = threshold / (1 + threshold) * _SLACK
    entries = entries.withColumn("wanted", F.lit(True) if wanted is None else wanted)
    prefixes, join_bounds = measure(
        number_rows_by_slice(
            entries, "basket_id", slice_key, [popular_first, "item"], "rest"
        )
        .filter(F.col("rest") >= threshold * _SLACK * F.col("n_items"))
        .select("item", "basket_id", "n_items", "rest", "wanted", "frequency"),
        most_per_key=F.coalesce(F.max("frequency"), F.lit(0)),
    )

    prefixes = prefixes.drop("frequency")
    smaller_prefixes = prefixes.filter(
        F.col("rest") >= 2 * min_overlap_ratio * F.col("n_items")
    )
    # A wanted basket joins any smaller basket; the others join only wanted baskets.
    wanted_flags = F.explode(F.expr("if(wanted, array(true, false), array(true))"))
    larger_prefixes = (
        prefixes if wanted is None else prefixes.withColumn("wanted", wanted_flags)
    )
    return (
        tiled_join(
            smaller_prefixes.toDF("item", "id_1", "n_1", "rest_1", "wanted"),
            larger_prefixes.toDF("item", "id_2", "n_2", "rest_2", "wanted"),
            ["item", "wanted"],
            **join_bounds,
        )
        .filter(_side_struct(1) < _side_struct(2))
        .filter(
            F.least("rest_1", "rest_2")
            >= min_overlap_ratio * (F.col("n_1") + F.col("n_2"))
        )
        .select(*SIZED_PAIR)
        .distinct()
    )
