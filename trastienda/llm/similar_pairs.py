"""List all matches of the parity-sketch join with their exact similarity, for review or weighting.

Unlike `near_duplicates`, which stops comparing documents once they are connected, this module
returns every matching pair. Identical texts form an equivalence class and are joined once, so exact
duplicates add no comparisons. The output is still quadratic in the size of a group of distinct but
mutually similar texts. Tiling spreads that work across tasks.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.near_duplicates import TILE_BYTES, with_candidate_buckets
from trastienda.llm.parity import Similarity, build_folded_sketches, hamming_distances
from trastienda.operators.lookups import lookup

_PAIRS_SCHEMA = f"a {corpus.ROW_TYPE}, b {corpus.ROW_TYPE}, n_shared long, n_union long"


class SimilarityJoinResult(NamedTuple):
    """The result of the similarity self-join.

    Attributes:
        members: The documents, plus `class_id` (the smallest id with the same text) and `n_links`
            (the number of other matching documents, including exact duplicates).
        pairs: One row per matching pair of distinct texts, with their class ids `a` and `b` (lower
            first) and the sizes of their shingle intersection (`n_shared`) and union (`n_union`).
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> SimilarityJoinResult:
    """Self-join the documents using the same similarity measure as `find_near_duplicates`.

    A text that is null or has no words matches nothing and forms its own class. A row with a null
    id has a null class and no matches. Rows with the same id and text count once; distinct texts
    with the same id count separately. Texts are compared in full, and the threshold is inclusive.
    Input columns are preserved unless an output column replaces them. Empty input gives empty output.
    """
    texts_df = corpus.select_keyed_texts(docs).filter("row.doc_id IS NOT NULL")
    digests_df = corpus.store(
        texts_df.select("row", F.sha2("text", 256).alias("digest")).distinct()
    )
    representative = F.min("row").alias("row")
    class_size = F.count("*").alias("size")
    classes_df = corpus.store(
        digests_df.groupBy("digest").agg(representative, class_size)
    )
    deduplicated_df = lookup(
        texts_df, classes_df.select("row"), "row", "left_semi"
    ).dropDuplicates(["row"])
    candidates_df = with_candidate_buckets(corpus.store(deduplicated_df), similarity)
    tiles = _group_into_tiles(candidates_df.filter("text IS NOT NULL"), tile_bytes)
    pairs_df = corpus.store(
        tiles.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, similarity), _PAIRS_SCHEMA
        )
    )

    nonempty_df = classes_df.join(
        candidates_df.filter("n_shingles > 0"), "row", "left_semi"
    )
    counts_df = lookup(
        digests_df, _count_neighbours(nonempty_df, pairs_df), "digest", "inner"
    ).drop("digest")
    singleton_defaults = {
        "class_id": F.coalesce("class_id", F.col("doc_id").cast("long")),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return SimilarityJoinResult(
        corpus.join_results(docs, counts_df).withColumns(singleton_defaults),
        pairs_df.withColumns({"a": F.col("a.doc_id"), "b": F.col("b.doc_id")}),
    )


def _count_neighbours(classes_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the `class_id` and per-document match count (`n_links`) for each `digest`."""
    edges_df = pairs_df.selectExpr("stack(2, a, b, b, a) AS (own, row)")
    neighbours_df = lookup(edges_df, classes_df.select("row", "size"), "row")
    counts_df = neighbours_df.groupBy(F.col("own").alias("row")).agg(
        F.sum("size").alias("reached")
    )
    return classes_df.join(counts_df, "row", "left").selectExpr(
        "digest", "row.doc_id AS class_id", "size - 1 + coalesce(reached, 0) AS n_links"
    )


def _group_into_tiles(candidates_df: DataFrame, tile_bytes: int) -> GroupedData:
    """Salt each candidate bucket (`home`) and build one tile per unordered pair of salts."""
    members_df = candidates_df.withColumn("home", F.explode("homes"))
    skewed_groups = corpus.find_skewed_groups(
        members_df, ["home"], F.col("weight"), tile_bytes
    )
    other_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_df = corpus.with_salt(members_df, skewed_groups, "row").withColumn(
        "opposite", other_salts
    )
    tile_key = F.struct(
        "home", F.least("salt", "opposite"), F.greatest("salt", "opposite")
    )
    return replicated_df.select(
        tile_key.alias("tile"), "home", "salt", "row", "homes", "text"
    ).groupBy("tile")


def _verify_tile_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the matching pairs between a tile's two salt groups, or within its only group.

    Pairs that share several buckets are verified only in the lowest, so each is emitted once.
    """
    tile = tile.drop_columns("tile").sort_by("salt")
    salts = tile["salt"].to_numpy()
    bucket = tile["home"][0].as_py()
    right_start = int(np.searchsorted(salts, salts[-1]))
    hashed_sets = similarity.hashed_sets(tile["text"])
    sketches = build_folded_sketches(hashed_sets)
    sizes = hashed_sets.sizes()
    doc_ids = [row["doc_id"] for row in tile["row"].to_pylist()]
    bucket_sets = list(map(set, tile["homes"].to_pylist()))
    texts = tile["text"].cast(pa.large_binary()).to_pylist()
    get_shingles = cache(similarity.shingles)

    matches = []
    for i in range(right_start or len(tile) - 1):
        candidates = np.arange(right_start or i + 1, len(tile))
        distances = hamming_distances(sketches[i], sketches[candidates])
        for j in candidates[
            similarity.may_hold(distances, sizes[i], sizes[candidates])
        ].tolist():
            if min(bucket_sets[i] & bucket_sets[j]) != bucket:
                continue
            left_shingles = get_shingles(texts[i])
            right_shingles = get_shingles(texts[j])
            if similarity.holds(left_shingles, right_shingles):
                a, b = sorted((i, j), key=doc_ids.__getitem__)
                matches.append(
                    (
                        a,
                        b,
                        len(left_shingles & right_shingles),
                        len(left_shingles | right_shingles),
                    )
                )
    a, b, n_shared, n_union = np.array(matches, np.int64).reshape(-1, 4).T
    pair_columns = {"a": tile["row"].take(a), "b": tile["row"].take(b)}
    return pa.table({**pair_columns, "n_shared": n_shared, "n_union": n_union})
