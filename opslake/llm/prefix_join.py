"""Cluster sets by Jaccard similarity using the grouped prefix join (Bouros et al., 2012).

With tokens sorted by ascending frequency, two similar sets must share a token in their short
prefixes. Sets with the same size and prefix pass or fail the filters together, so they are collapsed
into a group. Pairs of groups are filtered before being expanded to their members and verified.

Only cluster membership is needed, so sets already in the same cluster are never compared. Large
numbers of near-duplicates are first linked through pivots, which takes a linear number of
comparisons. After that, a group that spans several clusters is split into one group per cluster.
Joins on a token, group, pivot or cluster are salted, because any of these keys may be heavily skewed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from opslake.llm.components import connected_components
from opslake.llm.frames import hash_block_id, explode_block_ids, stored
from opslake.llm.shingles import PARITY_WORDS
from opslake.operators.joins import salted_join

_PAIR_COLUMNS = ["left", "left_root", "right", "right_root"]
_TILE_POSTINGS = 256
# Below this many comparisons per posting, a pivot pass costs more than it can save.
_FEW_COMPARISONS = 16


@dataclass(frozen=True)
class JaccardThreshold:
    """Bounds derived from a Jaccard similarity threshold, in exact integer arithmetic."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared token with every similar set."""
        max_distance = 1 - self.threshold
        return (
            floor(
                size.cast("long") * max_distance.numerator / max_distance.denominator
            ).cast("int")
            + 1
        )

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )


def cluster_similar_sets(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Return ``(node, root)`` rows, where transitively similar sets share a root.

    ``sets`` is a materialised table with a unique ``node`` and the fields of ``shingle_set``. Nodes
    missing from the result are not similar to any other node.
    """
    prefixes = stored(_compute_prefixes(sets, jaccard))
    members = prefixes.select("node", "group", col("node").alias("root"))
    prev_comparisons = 0
    for iteration in itertools.count():
        groups = stored(_aggregate_groups(members, prefixes))
        tokens = stored(_cross_cluster_tokens(groups, iteration))
        totals = F.sum("postings"), F.sum(
            col("postings").cast("double") * col("strays")
        )
        num_postings, comparisons = (
            total or 0 for total in tokens.agg(*totals).first()
        )
        if iteration and not num_postings:
            break
        stalled = iteration >= 2 and 2 * comparisons > prev_comparisons
        is_final_pass = iteration and (
            stalled or comparisons <= _FEW_COMPARISONS * num_postings
        )
        postings = salted_join(_postings(groups), tokens, ["token"])
        if not is_final_pass:
            root_merges = _find_root_merges(
                _pivot_pairs(groups, postings, jaccard), members, sets, jaccard
            )
            # If a later pivot pass merges nothing, the final pass can reuse these groups and tokens.
            is_final_pass = iteration and root_merges.isEmpty()
        if is_final_pass:
            pairs = _expand_groups(
                stored(_remaining_pairs(groups, postings, jaccard)), "left", members
            )
            root_merges = _find_root_merges(pairs, members, sets, jaccard)
        members = stored(_merged(members, root_merges))
        prev_comparisons = comparisons
        if is_final_pass:
            break
    return members.select("node", "root")


def _compute_prefixes(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Compute each set's ``group`` and ``prefix``, omitting tokens unique to it (counted in ``own``)."""
    tokens = sets.select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("token")
    )
    shared_tokens = tokens.groupBy("token").count().filter("count > 1")
    ranked = (
        salted_join(tokens, shared_tokens, ["token"])
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
        .withColumn("own", col("size") - F.size("tokens"))
    )
    length = jaccard.prefix_length(col("size")) - col("own")
    group_key = struct(
        "size", "own", xxhash64("prefix").alias("prefix"), lit(-1).alias("part")
    )
    return (
        ranked.filter(length > 0)
        .select("node", "size", "own", F.slice("tokens", 1, length).alias("prefix"))
        .withColumn("group", group_key)
        .join(sets.select("node", "parity"), "node")
    )


def _aggregate_groups(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per group, with the bitwise AND and OR of its members' parity bits."""
    parity_words = [col("parity")[i] for i in range(PARITY_WORDS)]
    return (
        members.join(prefixes.drop("group"), "node")
        .groupBy("group")
        .agg(
            min_by("root", "node").alias("root"),
            F.min("node").alias("leader"),
            any_value("prefix").alias("prefix"),
            array(*map(bit_and, parity_words)).alias("all_bits"),
            array(*map(bit_or, parity_words)).alias("any_bits"),
        )
    )


def _postings(groups: DataFrame) -> DataFrame:
    """Explode each group's prefix into rows of ``token``, ``leader`` and a ``posting`` struct."""
    position = (col("group.own") + col("index")).alias("place")
    posting = struct("group", "root", "leader", position).alias("posting")
    tokens = groups.select("*", posexplode("prefix").alias("index", "token"))
    return tokens.select("token", "leader", posting)


def _cross_cluster_tokens(groups: DataFrame, iteration: int) -> DataFrame:
    """Return the tokens that appear in the prefixes of more than one cluster.

    ``home`` is the cluster with the most ``postings``, and ``strays`` counts the postings of all
    other clusters. The first iteration picks the ``pivot`` with the fewest rarer tokens, as is
    typical of the original among many edited copies. Later iterations pick pivots by a hash shared
    across tokens, so that most tokens agree on the pivot.
    """
    posting = col("posting")
    rank = posting["place"] if iteration == 0 else lit(0)
    pivot_sort_key = struct(rank, xxhash64(posting["leader"], lit(iteration)), posting)
    return (
        _postings(groups)
        .groupBy("token", "posting.root")
        .agg(count("*").alias("count"), F.min(pivot_sort_key).alias("draw"))
        .groupBy("token")
        .agg(
            F.sum("count").alias("postings"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max(struct("count", "root"))["root"].alias("home"),
            F.min("draw")["posting"].alias("pivot"),
        )
        .filter("strays > 0")
    )


def _pivot_pairs(
    groups: DataFrame, postings: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Pair each group (``right``) with its own leader and the pivots of its tokens (``left``)."""
    pivots = postings.filter(
        _passes_positional_filter(col("pivot"), col("posting"), jaccard)
    )
    pairs = groups.select("leader", "root", "group").union(
        pivots.select("pivot.leader", "pivot.root", "posting.group")
    )
    leader = struct(col("leader").alias("node"), "root")
    return pairs.distinct().select(leader.alias("left"), col("group").alias("right"))


def _remaining_pairs(
    groups: DataFrame, postings: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return all cross-cluster pairs of groups that pass the filters.

    Every such pair has a posting outside the token's ``home`` cluster. These minority postings are
    joined to all of the token's postings in bounded-size tiles. The filters are part of the join
    condition, so rejected pairs are never materialised.
    """
    parity_bits = groups.select("leader", "all_bits", "any_bits")
    posting = struct("posting.*", "all_bits", "any_bits").alias("posting")
    # Materialise the postings so that the two sides of the self-join don't repeat the upstream joins.
    postings = stored(
        postings.join(parity_bits, "leader").select(
            "token", "postings", "strays", "home", posting
        )
    )
    num_tile_rows, num_tile_cols = (
        ceil(col(name) / _TILE_POSTINGS) for name in ("strays", "postings")
    )
    minority_postings = postings.filter("posting.root != home").withColumn(
        "column", explode_block_ids(num_tile_cols)
    )
    minority_postings = minority_postings.select(
        array("token", hash_block_id(num_tile_rows, "posting.leader"), "column").alias(
            "tile"
        ),
        col("posting").alias("left"),
    )
    all_postings = postings.withColumn("row", explode_block_ids(num_tile_rows)).select(
        array("token", "row", hash_block_id(num_tile_cols, "posting.leader")).alias(
            "tile"
        ),
        col("posting").alias("right"),
        "home",
    )
    left, right = col("left"), col("right")
    return (
        minority_postings.join(all_postings, "tile")
        .filter("right.root = home or left.root < right.root")
        .filter(
            _passes_positional_filter(left, right, jaccard)
            & _passes_parity_filter(left, right, jaccard)
        )
        .select(left["group"].alias("left"), right["group"].alias("right"))
        .distinct()
    )


def _passes_positional_filter(
    left: Column, right: Column, jaccard: JaccardThreshold
) -> Column:
    """Check that enough tokens remain to meet the threshold if this is the first shared token."""
    sizes = [posting["group"]["size"] for posting in (left, right)]
    max_overlap = least(sizes[0] - left["place"], sizes[1] - right["place"])
    return jaccard.is_reached(max_overlap, sizes[0] + sizes[1])


def _passes_parity_filter(
    left: Column, right: Column, jaccard: JaccardThreshold
) -> Column:
    """Check that the threshold is reachable given the parity bits that differ in all member pairs."""
    differing_bits = sum(
        bit_count(a["all_bits"][i].bitwiseAND(bitwise_not(b["any_bits"][i])))
        for i in range(PARITY_WORDS)
        for a, b in ((left, right), (right, left))
    )
    total_size = left["group"]["size"] + right["group"]["size"]
    return jaccard.is_reached(shiftright(total_size - differing_bits, 1), total_size)


def _expand_groups(pairs: DataFrame, end: str, members: DataFrame) -> DataFrame:
    """Expand the group in column ``end`` of each pair into one ``(node, root)`` row per member."""
    nodes = salted_join(members.withColumnRenamed("group", end), pairs, [end])
    return nodes.withColumn(end, struct("node", "root")).drop("node", "root")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return both roots for each pair of similar sets that are still in different clusters."""
    pairs = stored(
        pairs.filter("left.root != right.root")
        .select("left.*", "right.*")
        .toDF(*_PAIR_COLUMNS)
    )
    left, right = (
        sets.select("node", "shingles").toDF(side, f"{side}_set")
        for side in _PAIR_COLUMNS[::2]
    )
    pairs = salted_join(pairs, left, ["left"]).join(right, "right")
    overlap = F.size(array_intersect("left_set", "right_set"))
    is_similar = jaccard.is_reached(overlap, F.size("left_set") + F.size("right_set"))
    return pairs.filter(is_similar).select("left_root", "right_root")


def _find_root_merges(
    pairs: DataFrame, members: DataFrame, sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Verify (set, group) pairs and map each linked ``root`` to its smaller ``merged`` root."""
    edges = _verify_pairs(_expand_groups(pairs, "right", members), sets, jaccard)
    return connected_components(edges).toDF("root", "merged")


def _merged(members: DataFrame, root_merges: DataFrame) -> DataFrame:
    """Merge clusters according to ``root_merges`` and split each group by cluster."""
    root = coalesce("merged", "root")
    group_key = col("group").withField("part", root)
    joined = salted_join(members, root_merges, ["root"], "left")
    return joined.select("node", group_key, root).toDF(*members.columns)
