"""A prefix trie over conversations, used to measure the savings from prefix caching.

A conversation may be a fork that inherits its first turns from a base conversation. Forks are
reconstructed without copying text. Each prefix of each reconstructed conversation is a row with a
composed fingerprint and a reference to its last stored turn, and a node groups rows with the same
fingerprint. Texts are compared only when a group references multiple stored turns.

No step collects a node's members or a conversation's turns: groups use partial aggregation, joins
are salted, and running sums are chunked. The number of passes is independent of the trie depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from opslake.llm.frames import stored
from opslake.llm.turn_monoid import PRIME, TurnMonoid
from opslake.operators.joins import Lookup, join_lookup, semi_join
from opslake.operators.ordered import row_number, running_sum, scan_in_order

_TRIE_EDGE_COLUMNS = ["node", "parent", "reference", "text_bytes"]


class PrefixTrie:
    """A trie of conversation prefixes, stored as DataFrames.

    ``nodes`` has one row per distinct prefix, including the empty root. A node's members are the
    conversations with that prefix. The columns are the key ``node``, ``conv_id`` (the smallest
    member id), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes`` (the UTF-8 bytes of text saved by sharing, summed over the subtree).
    ``stored_turn`` holds the ``conv_id`` and ``turn`` needed to look up the node's last turn.

    ``endings`` maps each ``conv_id`` to its terminal ``node``.
    """

    def __init__(
        self,
        turns: DataFrame,
        prefixes: DataFrame,
        variants: DataFrame,
        monoid: TurnMonoid,
    ):
        self.nodes = _compute_node_stats(variants, prefixes)
        self.endings = prefixes.filter("ends").select("conv_id", "node")
        self._turns = turns
        self._beginnings = prefixes
        self._variants = variants
        self._monoid = monoid

    def with_last_turns(self, rows: DataFrame, output: str = "last_turn") -> DataFrame:
        """Add the ``role`` and ``text`` of the last turn of each row's ``node`` (null for the root).

        Each text is fetched once, using the reference to one of its stored turns.
        """
        variants = semi_join(self._variants.dropna(subset="reference"), rows, ["node"])
        references = variants.groupBy("node").agg(F.min("reference").alias("reference"))
        contents = _join_turn_contents(references, self._turns, self._monoid)
        last_turns = contents.groupBy("node").agg(F.min("content").alias(output))
        return join_lookup(rows.drop(output), last_turns, ["node"], "left")

    def reuse(self) -> DataFrame:
        """Return, per ``conv_id``, the longest prefix shared with a lower-id conversation.

        The prefix covers ``reused_turns`` of ``n_turns`` and ``reused_bytes`` of ``n_bytes``.
        ``source_id`` is the first conversation with that prefix, or null if nothing is reused.
        A cache or fork store only needs the remaining suffix. The sum of ``reused_bytes`` equals
        the root's ``saved_bytes``.
        """
        aggregates = F.min("conv_id").alias("first_id"), F.sum("n_convs").alias(
            "n_convs"
        )
        shared = self._variants.groupBy("node").agg(*aggregates).filter("n_convs > 1")
        depth = col("node.length")
        text_bytes = coalesce("text_bytes", lit(0))
        is_reused = (col("first_id") < col("conv_id")) & (depth > 0)
        prefixes = join_lookup(
            self._beginnings, shared.drop("n_convs"), ["node"], "left"
        )
        return prefixes.groupBy("conv_id").agg(
            F.max(depth).alias("n_turns"),
            F.sum(text_bytes).alias("n_bytes"),
            count_if(is_reused).alias("reused_turns"),
            F.sum(when(is_reused, text_bytes).otherwise(0)).alias("reused_bytes"),
            F.max(when(is_reused, col("first_id"))).alias("source_id"),
        )


def build_prefix_trie(
    turns: DataFrame,
    base_id: Column | None = None,
    head_turns: Column | None = None,
    lanes: int = 4,
    prime: int = PRIME,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``base_id`` and ``head_turns`` describe forks and must be constant within a conversation. A fork
    is reconstructed by replacing its first ``head_turns`` turns with the first ``head_turns``
    original turns of its base (all if the base has fewer, none if it is missing or null). A null or
    negative ``head_turns`` leaves the conversation unchanged.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and texts are compared in
    full regardless of length. Rows with a null ``conv_id`` and any extra columns are ignored. Empty
    input produces no nodes, not even a root.

    The result is exact: on a fingerprint collision, the build is retried with ``lanes`` doubled.
    """
    turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias(
            "stored_turn"
        ),
        struct(*(coalesce(c, lit("")).alias(c) for c in ("role", "text"))).alias(
            "content"
        ),
        lit(base_id).cast("long").alias("base_id"),
        greatest(lit(head_turns).cast("long"), lit(0)).alias("head_turns"),
    ).filter(isnotnull("conv_id"))
    sortable = _with_tie_breakers(turns)
    while True:
        monoid = TurnMonoid(lanes, prime)
        prefixes = _reconstruct_prefixes(_original_prefixes(sortable, monoid), monoid)
        variants = stored(
            prefixes.groupBy(*_TRIE_EDGE_COLUMNS).agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                count_if("ends").alias("n_ends"),
            )
        )
        if _is_sound(variants, turns, monoid):
            return PrefixTrie(turns, prefixes, variants, monoid)
        lanes *= 2


def _with_tie_breakers(turns: DataFrame) -> DataFrame:
    """Add the content as ``tie`` for duplicate turn numbers only, to avoid sorting other text."""
    duplicates = Lookup(turns.groupBy("stored_turn").count().filter("count > 1"))
    if duplicates.is_empty:
        return turns.withColumn("tie", lit(0))
    tie_breaker = when(isnotnull("count"), col("content"))
    return duplicates.onto(turns, ["stored_turn"], "left").withColumn(
        "tie", tie_breaker
    )


def _turn_reference(monoid: TurnMonoid) -> Column:
    """Build the join key for a stored turn. Content hashes disambiguate duplicate turn numbers."""
    hashes = monoid.hashes(col("content.role"), col("content.text"))
    hash_columns = (value.alias(name) for value, name in zip(hashes, monoid.names))
    return struct("stored_turn", *hash_columns).alias("reference")


def _original_prefixes(turns: DataFrame, monoid: TurnMonoid) -> DataFrame:
    """Compute each turn's 1-based ``position`` and inclusive and exclusive prefix fingerprints."""
    passthrough_columns = ["conv_id", "base_id", "head_turns"]
    hashed = stored(
        turns.select(
            *passthrough_columns,
            "stored_turn.turn",
            "tie",
            monotonically_increasing_id().alias("row"),
            _turn_reference(monoid),
            octet_length("content.text").cast("long").alias("text_bytes"),
        )
    )
    position, lanes = col("position"), monoid.names
    terms = monoid.shifted((col("reference")[lane] for lane in lanes), position - 1)
    scanned = scan_in_order(
        hashed,
        ["conv_id"],
        ["turn", "tie", "row"],
        {"position": row_number(), **dict(zip(lanes, terms))},
        {f"{lane}_sum": running_sum(col(lane)) for lane in lanes},
    )
    sums = [col(f"{lane}_sum") for lane in lanes]
    parent_sums = [total - col(lane) for total, lane in zip(sums, lanes)]
    fingerprints = {
        "node": monoid.fingerprint(position, sums),
        "parent": monoid.fingerprint(position - 1, parent_sums),
    }
    return stored(
        scanned.withColumns(fingerprints).select(
            *passthrough_columns, position, *_TRIE_EDGE_COLUMNS
        )
    )


def _reconstruct_prefixes(originals: DataFrame, monoid: TurnMonoid) -> DataFrame:
    """Return one row per prefix of each reconstructed conversation; ``ends`` flags the last."""
    position = col("position")
    head_turns = col("head_turns")
    node = col("node")
    replaced_prefix = F.max(when(position <= head_turns, node))
    conversations = originals.groupBy("conv_id", "base_id", "head_turns").agg(
        F.max(position).alias("turns"),
        coalesce(replaced_prefix, monoid.identity()).alias("cut"),
    )
    base_prefixes = originals.select(
        col("conv_id").alias("base_id"), position, *_TRIE_EDGE_COLUMNS
    )
    base_lengths = base_prefixes.groupBy("base_id").agg(
        F.max(position).alias("base_turns")
    )
    n_inherited = least(head_turns, coalesce("base_turns", lit(0)))
    head_positions = join_lookup(
        conversations, base_lengths, ["base_id"], "left"
    ).select(
        "conv_id",
        "base_id",
        "cut",
        n_inherited.alias("taken"),
        (n_inherited + col("turns") - col("cut.length")).alias("turns"),
        explode(sequence(lit(0), n_inherited)).alias("position"),
    )
    heads = join_lookup(
        stored(head_positions), base_prefixes, ["base_id", "position"], "left"
    )
    heads = stored(heads.withColumn("node", coalesce(node, monoid.identity())))

    fork_points = heads.filter("position = taken").select(
        "conv_id", "turns", "cut", node.alias("head")
    )
    suffix_turns = join_lookup(
        originals.filter(position > head_turns), fork_points, ["conv_id"]
    )
    suffixes = suffix_turns.withColumns(
        {c: monoid.spliced(col("head"), col(c), col("cut")) for c in ("node", "parent")}
    )
    columns = (
        "conv_id",
        *_TRIE_EDGE_COLUMNS,
        (node["length"] == col("turns")).alias("ends"),
    )
    return heads.select(*columns).union(stored(suffixes.select(*columns)))


def _is_sound(variants: DataFrame, turns: DataFrame, monoid: TurnMonoid) -> bool:
    """Return whether all rows of each node have the same parent and last turn.

    If so, by induction from the root they are the same turn sequence, so no fingerprints collide.
    """
    ambiguous = Lookup(
        variants.groupBy("node").count().filter("count > 1").select("node")
    )
    if ambiguous.is_empty:
        return True
    references = ambiguous.onto(variants, ["node"], "left_semi").select(
        "node", "parent", "reference"
    )
    edge = struct("parent", "content")
    has_collision = (F.min(edge) != F.max(edge)).alias("differs")
    compared = (
        _join_turn_contents(references, turns, monoid)
        .groupBy("node")
        .agg(has_collision)
    )
    return compared.filter("differs").isEmpty()


def _join_turn_contents(
    references: DataFrame, turns: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """Join each row to the ``content`` of its stored turn on ``reference``.

    A common prefix produces many references to a few distinct texts. If their hashes are small
    enough to broadcast, a semi join filters out all other turns before the shuffle.
    """
    lookup = Lookup(references)
    contents = turns.select(_turn_reference(monoid), "content")
    if not lookup.is_small:
        hash_key = xxhash64(*(col("reference")[lane] for lane in monoid.names)).alias(
            "sign"
        )
        hashes = Lookup(lookup.rows.select(hash_key).distinct())
        if hashes.is_small:
            contents = hashes.onto(
                contents.select("*", hash_key), ["sign"], "left_semi"
            ).drop("sign")
    return lookup.onto(contents, ["reference"])


def _compute_node_stats(variants: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per node with its statistics.

    Each node's metrics are attributed to its smallest member. A subtree's total is then the sum
    attributed to its root's members, minus the ancestor metrics attributed to the smallest of them.
    """
    n_convs = F.sum("n_convs")
    nodes = variants.groupBy("node", "parent", "text_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        col("node.length").alias("depth"),
        n_convs.alias("n_convs"),
        F.min("reference.stored_turn").alias("stored_turn"),
        (F.sum("n_ends") == n_convs).cast("long").alias("n_leaves"),
        ((n_convs - 1) * coalesce("text_bytes", lit(0))).alias("saved_bytes"),
    )
    metrics = ["n_leaves", "saved_bytes"]
    sort_keys = variants.select("conv_id", col("node.length").alias("depth"))
    running_sums = {f"{name}_so_far": running_sum(col(name)) for name in metrics}
    nodes = stored(
        scan_in_order(
            nodes, ["conv_id"], ["depth"], running_sums, sample_from=sort_keys
        )
    )

    sums = [F.sum(name).alias(name) for name in metrics]
    member_totals = join_lookup(
        prefixes.select("conv_id", "node"),
        nodes.groupBy("conv_id").agg(*sums),
        ["conv_id"],
    )
    children = nodes.select(col("parent").alias("node"), lit(True).alias("is_child"))
    node_totals = (
        member_totals.unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(struct(*sums).alias("charged"), count("is_child").alias("n_children"))
    )
    # Only shared parents need a lookup: a single-member node has the same conv_id as its child.
    shared = (
        nodes.filter("n_convs > 1")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    ancestor_totals = {name: col(f"{name}_so_far") - col(name) for name in metrics}
    return (
        join_lookup(nodes, shared, ["parent"], "left")
        .join(node_totals, "node")
        .select(
            "node",
            "conv_id",
            "depth",
            parent_conv_id.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            *(
                (col("charged")[name] - ancestor_totals[name]).alias(name)
                for name in metrics
            ),
            "stored_turn",
        )
    )
