"""Prefix trie over conversation turns: shared prefixes and the savings from deduplicating them.

Each node is identified by a 128-bit digest of its turns: the XOR of one hash per turn and depth.
The digest is a running aggregate, so even a heavily skewed conversation is distributed across
tasks. Subtree totals are aggregated in depth bands (see `depth_bands`).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.depth_bands import compute_subtree_sums, with_band_ancestors
from trastienda.llm.expressions import make_struct, split_on_whitespace
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup
from trastienda.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    WindowFrame,
    accumulate,
    row_number,
    running_max,
)

BAND_HEIGHT = 16

_TURN_SORT_COLUMNS = ["turn", "tiebreak"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by `depth` and the smallest `conv_id` that passes through them.

    Attributes:
        nodes: One row per node, with `parent_conv_id` (null for the root), `n_convs` (conversations
            passing through it), `n_children`, `n_leaves` (leaves in its subtree), `n_words` (words
            in its last turn) and `saved_tokens` (words saved across its subtree by storing each
            shared turn only once).
        ends: One row per conversation (`member`), with the `conv_id` and `depth` of its final node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn in the trie's source table.

        Together with `ends`, the result represents every conversation, storing shared turns once.
        """
        return self.nodes.join(number_turns(turns), ["conv_id", "depth"], "left")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at the empty prefix.

    Two turns are equal if their `role` and full `text` match, treating nulls as empty strings.
    Turns are ordered by `turn`, nulls first, with ties broken by role and then text. Duplicate rows
    count as separate turns. Rows with a null `conv_id` and all other columns are ignored. With no
    conversations, the trie has no nodes, not even a root.

    Args:
        conversations: Additional `conv_id`s. A conversation without turns ends at the root.
        band_height: Maximum number of ancestors that a node's values are propagated to.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    with corpus.working_tables(turns.sparkSession) as store_result:
        path_nodes = store_result(
            with_band_ancestors(_build_path_nodes(turns, conversations), band_height)
        )
    nodes = corpus.store(
        path_nodes.groupBy("node", "depth", "above", "n_words").agg(
            F.min("path").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").cast("long").alias("n_leaves"),
            ((F.count("*") - 1) * F.col("n_words")).alias("saved_tokens"),
        )
    )
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    subtree_sums = compute_subtree_sums(
        nodes, path_nodes, ["n_leaves", "saved_tokens"], band_height, max_depth
    )

    parent = F.try_element_at("above", F.lit(-1))
    child_counts = nodes.groupBy(parent.alias("node")).agg(
        F.count("*").alias("n_children")
    )
    node_stats = (
        nodes.select(
            "node", parent.alias("parent"), "conv_id", "depth", "n_convs", "n_words"
        )
        .join(subtree_sums, "node")
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    terminal_nodes = path_nodes.filter("is_last").selectExpr("path AS member", "node")
    return PrefixTrie(
        nodes=lookup(node_stats, parents, "parent").select(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
            ),
            *("saved_tokens", "n_words"),
        ),
        ends=lookup(
            terminal_nodes, nodes.select("node", "conv_id", "depth"), "node"
        ).drop("node"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `role` and `text`, as used by `build_trie`."""
    numbered = accumulate(
        _prepare_turns_for_sort(turns),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        depth=row_number(),
    )
    return numbered.select("conv_id", "depth", "role", "text")


def _prepare_turns_for_sort(turns: DataFrame) -> DataFrame:
    """Clean up nulls and add `tiebreak`, which puts text in the sort key only for tied turns."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    cleaned = turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        corpus.text_or_empty().alias("text"),
    )
    join_key = F.struct("conv_id", "turn").alias("place")
    duplicate_keys = corpus.store(
        cleaned.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    flagged = lookup(
        cleaned.select("*", join_key), duplicate_keys.select(join_key, "count"), "place"
    )
    tiebreak = F.when(F.isnotnull("count"), F.struct("role", "text"))
    return flagged.withColumn("tiebreak", tiebreak).drop("place", "count")


def _build_path_nodes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return `node`, `parent` and `is_last` at each `depth` of each conversation (`path`)."""
    serialized_turn = F.concat_ws(":", F.octet_length("role"), "role", "text")
    turn_digests = corpus.store(
        _prepare_turns_for_sort(turns).select(
            "conv_id",
            *_TURN_SORT_COLUMNS,
            F.unhex(F.sha2(serialized_turn, 256)).alias("digest"),
            F.size(split_on_whitespace(F.col("text"))).cast("long").alias("n_words"),
        )
    )
    numbered = accumulate(
        turn_digests, ["conv_id"], _TURN_SORT_COLUMNS, depth=row_number()
    ).select(
        "conv_id",
        "depth",
        "n_words",
        F.xxhash64("depth", F.substring("digest", 1, 16)).alias("high"),
        F.xxhash64("depth", F.substring("digest", 17, 16)).alias("low"),
    )
    id_sources = [df for df in (turn_digests, conversations) if df is not None]
    conv_ids = union_all(
        df.select(F.col("conv_id").cast("long")) for df in id_sources
    ).dropna()
    root_columns = dict.fromkeys(
        ["depth", "n_words", "high", "low"], F.lit(0).cast("long")
    )
    hashed = corpus.store(
        numbered.unionByName(conv_ids.distinct().withColumns(root_columns))
    )

    prefix_hashes = OrderedGroups(hashed, ["conv_id"], ["depth"]).accumulate(
        hashed,
        node_high=_running_xor("high"),
        node_low=_running_xor("low"),
        final_depth=running_max("depth", WindowFrame.AFTER),
    )
    high, low = F.col("node_high"), F.col("node_low")
    parent = make_struct(
        high=high.bitwiseXOR(F.col("high")), low=low.bitwiseXOR(F.col("low"))
    )
    return prefix_hashes.select(
        F.col("conv_id").alias("path"),
        "depth",
        make_struct(high=high, low=low).alias("node"),
        F.when(F.col("depth") > 0, parent).alias("parent"),
        F.isnull("final_depth").alias("is_last"),
        "n_words",
    )


def _running_xor(column: str) -> RunningAggregate:
    def combine(left: Column, right: Column) -> Column:
        return F.coalesce(left.bitwiseXOR(right), left, right)

    return RunningAggregate(F.bit_xor, combine, column, WindowFrame.THROUGH)
