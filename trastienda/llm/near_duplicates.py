"""Near-duplicate clustering using an exact Jaccard join on parity sketches (see `parity`).

If two similar sets differ in at most `d` blocks, then by the pigeonhole principle they share a
block among their `d + 1` rarest (prefix filtering). Most documents have that many unique blocks and
are pruned. The rest are grouped into the buckets (`homes`, see `tally`) of their rarest blocks,
where pairs are filtered by Hamming distance and then verified on the actual shingles.

Only connectivity matters, so documents already in the same component are never compared:

1. Each candidate is sent to its first bucket only. A skewed bucket is salted, and its most typical
   document is replicated to every salt. This connects a duplicate cluster in linear time.
2. Buckets that still span several components are split into tiles (see `tiles`). Tiles receive
   sketches but no texts, and compare two documents only in the first bucket they share.
3. Each group of close sketches in a tile becomes a new bucket, which is verified on the full texts,
   so there are no false negatives.

Pages sharing a template can skew a bucket without being similar. When tiling would cost more than
counting their shingles, the shingles are counted, and pairs in which both pages have too many
unique shingles to match are pruned.

For the matching pairs themselves, see `similar_pairs`.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import Ragged, sizes_to_bounds, mix64, concat_ranges
from trastienda.llm.parity import (
    PortableSketches,
    Similarity,
    build_folded_sketches,
    hamming_distances,
    serialize_sketches,
)
from trastienda.llm.tally import NO_PARTITION, KeyStatsLookup, map_with_key_stats
from trastienda.llm.tiles import (
    find_unmerged_partitions,
    iter_candidate_pairs,
    assign_tiles,
)
from trastienda.operators.components import connected_components
from trastienda.operators.lookups import lookup

TILE_BYTES = 1 << 20

# Per-row overhead in bytes for texts and sketches, which caps the pairs in a tile of short rows.
_ROW_WEIGHT, _SKETCH_WEIGHT = 1000, 256
# Replicating a sketch to this many tiles costs about as much as counting the shingles of its text.
_SIDES_WORTH_A_COUNT = 4
_EDGES_SCHEMA = "a long, b long"
_SKETCH_FIELDS = (
    "n_shingles long, homes array<int>, novelty double, sketch binary, text string"
)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the row's connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle; a null or blank text has no shingles and matches nothing. Rows with the same id
    share their matches. A row with a null id has a null component and matches nothing.
    Texts are never truncated, and the similarity threshold is inclusive.
    Other columns pass through unless an output column replaces them. Empty input gives empty output.

    Args:
        tile_bytes: Bytes of texts or sketches on each side of the tile that a task compares.
    """
    with corpus.working_tables(docs.sparkSession) as persist:
        return corpus.join_results(
            docs, persist(_compute_components(docs, similarity, tile_bytes))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return, unchanged, the rows whose id is the smallest in their component or is null.

    Rows with identical id and text are deduplicated.
    """
    with corpus.working_tables(docs.sparkSession) as persist:
        duplicates = persist(
            _compute_components(docs, similarity, TILE_BYTES).filter(
                "component_id < row.doc_id"
            )
        )
    return corpus.without(corpus.deduplicate_rows(docs), duplicates)


def with_candidate_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct `row` with its `n_shingles` and candidate buckets (`homes`).

    Similar texts share at least one bucket. Only rows with a bucket retain their `text` and have a
    `sketch` and a `weight`, the text's size plus overhead.
    """
    sketched = corpus.store(
        map_with_key_stats(
            texts,
            lambda pack: _compute_signatures(pack, similarity),
            lambda pack, get_key_stats: _choose_buckets(
                pack, get_key_stats, similarity
            ),
            f"{corpus.ROW_FIELD}, {_SKETCH_FIELDS}",
        ).dropDuplicates(["row"])
    )
    return sketched.withColumn("weight", F.octet_length("text") + _ROW_WEIGHT)


def _compute_components(
    docs: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    rows = with_candidate_buckets(
        corpus.select_keyed_texts(docs), similarity
    ).withColumn("part", F.col("row.doc_id"))
    for build_tiles in (
        _group_by_first_bucket,
        partial(_build_text_tiles, similarity=similarity),
    ):
        tiles = build_tiles(
            rows.filter("text IS NOT NULL AND part IS NOT NULL"), tile_bytes
        )
        edges = corpus.store(
            tiles.applyInArrow(lambda tile: _link(tile, similarity), _EDGES_SCHEMA)
        )
        if not edges.isEmpty():
            components = connected_components(edges).selectExpr(
                "node AS part", "lowest"
            )
            rows = lookup(rows, corpus.store(components), "part")
            rows = rows.withColumn("part", F.coalesce("lowest", "part")).drop("lowest")
    return rows.select("row", "n_shingles", F.col("part").alias("component_id"))


def _compute_signatures(pack: pa.Table, similarity: Similarity) -> Ragged:
    (signatures, bounds), doc_indices = similarity.blocks(
        similarity.hashed_sets(pack["text"])
    )
    return Ragged(
        signatures, bounds[np.searchsorted(doc_indices, np.arange(len(pack) + 1))]
    )


def _choose_buckets(
    pack: pa.Table, get_key_stats: KeyStatsLookup, similarity: Similarity
) -> pa.Table:
    """Select the buckets of each document's rarest blocks, and score block rarity as `novelty`.

    The sketch and text are null for documents without a bucket.
    """
    shingle_sets = similarity.hashed_sets(pack["text"])
    (signatures, bounds), doc_indices = similarity.blocks(shingle_sets)
    counts, buckets = get_key_stats(signatures)
    prefix_lengths = similarity.most_differing(shingle_sets.sizes())[doc_indices] + 1
    n_unique = np.add.reduceat(buckets == NO_PARTITION, bounds[:-1], dtype=np.int64)

    doc_buckets = [set() for _ in range(len(pack))]
    novelty = np.ones(len(pack))
    for i in np.flatnonzero(n_unique < prefix_lengths):
        blocks = slice(bounds[i], bounds[i + 1])
        doc_index = doc_indices[i]
        by_rarity = np.lexsort((signatures[blocks], counts[blocks]))
        doc_buckets[doc_index].update(
            buckets[blocks][by_rarity[n_unique[i] : prefix_lengths[i]]].tolist()
        )
        novelty[doc_index] = min(novelty[doc_index], np.mean(1 / counts[blocks]))
    has_bucket = np.array(list(map(bool, doc_buckets)))
    candidates = np.flatnonzero(has_bucket)
    positions = pa.array(has_bucket.cumsum() - 1, mask=~has_bucket)
    return pa.table(
        {
            "row": pack["row"],
            "n_shingles": shingle_sets.sizes(),
            "homes": pa.array(map(sorted, doc_buckets), pa.list_(pa.int32())),
            "novelty": novelty,
            "sketch": serialize_sketches(shingle_sets, candidates).take(positions),
            "text": pack["text"].take(candidates).take(positions),
        }
    )


def _group_by_first_bucket(candidates: DataFrame, tile_bytes: int) -> GroupedData:
    members = candidates.withColumn("home", F.get("homes", 0))
    skewed = corpus.find_skewed_groups(members, ["home"], F.col("weight"), tile_bytes)
    most_typical = F.min(F.struct("novelty", "part", "text")).alias("centre")
    representatives = (
        lookup(members, skewed, "home", "left_semi").groupBy("home").agg(most_typical)
    )
    replicated = corpus.explode_salts(
        representatives.select("home", "centre.*"), skewed
    )
    columns = ["home", "salt", F.lit(0).alias("side"), "part", "text"]
    salted = corpus.with_salt(members, skewed, "row").select(columns)
    return salted.unionByName(replicated.select(columns)).groupBy("home", "salt")


def _build_text_tiles(
    candidates: DataFrame, tile_bytes: int, similarity: Similarity
) -> GroupedData:
    """Build tiles covering every pair of documents with close sketches in different components."""
    groups = _build_sketch_tiles(candidates, tile_bytes, similarity).applyInArrow(
        lambda tile: _close_groups(tile, similarity),
        f"{corpus.ROW_FIELD}, part long, weight int, home long",
    )
    members = corpus.store(groups).withColumn("is_aloof", F.lit(False))
    tiled = assign_tiles(members, find_unmerged_partitions(members, tile_bytes))
    return lookup(tiled, candidates.select("row", "text"), "row", "inner").groupBy(
        "tile"
    )


def _build_sketch_tiles(
    candidates: DataFrame, tile_bytes: int, similarity: Similarity
) -> GroupedData:
    """Build tiles covering every pair of documents in a bucket that could add an edge."""
    sketched = corpus.store(candidates.drop("novelty", "text"))
    weight = (F.length("sketch") + 4 * F.size("homes") + _SKETCH_WEIGHT).alias("weight")
    members = sketched.select("row", "part", weight, F.explode("homes").alias("home"))
    members = members.withColumn("is_aloof", F.lit(False))
    buckets = corpus.store(find_unmerged_partitions(members, tile_bytes))

    skewed = buckets.filter(F.col("loose") > _SIDES_WORTH_A_COUNT * tile_bytes)
    if not skewed.isEmpty():
        skewed_rows = (
            lookup(members, skewed, "home", "left_semi").select("row").distinct()
        )
        texts = lookup(
            candidates.select("row", "text"),
            corpus.store(skewed_rows),
            "row",
            "left_semi",
        )
        dissimilar = corpus.store(_find_dissimilar_rows(texts, similarity)).withColumn(
            "is_aloof", F.lit(True)
        )
        members = lookup(members.drop("is_aloof"), dissimilar, "row").fillna(
            {"is_aloof": False}
        )
        buckets = find_unmerged_partitions(members, tile_bytes)

    tiled = lookup(
        assign_tiles(members, buckets), sketched.drop("part"), "row", "inner"
    )
    earlier_buckets = F.filter("homes", lambda bucket: bucket < F.col("tile.home"))
    return (
        tiled.withColumn("earlier_homes", earlier_buckets).drop("homes").groupBy("tile")
    )


def _find_dissimilar_rows(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `row`s whose unique shingles exceed their share of a match's allowed difference.

    The unique shingles of both texts add to their difference, so no two of these rows are similar.
    """

    def extract_keys(pack: pa.Table) -> Ragged:
        return similarity.hashed_sets(pack["text"])

    def filter_dissimilar(pack: pa.Table, get_key_stats: KeyStatsLookup) -> pa.Table:
        shingle_sets = extract_keys(pack)
        n_unique = np.diff(
            sizes_to_bounds(get_key_stats(shingle_sets.values).homes == NO_PARTITION)[
                shingle_sets.bounds
            ]
        )
        is_dissimilar = ~similarity.may_hold(
            2 * n_unique, shingle_sets.sizes(), shingle_sets.sizes()
        )
        return pack.select(["row"]).filter(is_dissimilar)

    return map_with_key_stats(texts, extract_keys, filter_dissimilar, corpus.ROW_FIELD)


def _close_groups(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Assign a new bucket (`home`) to each group of a tile's documents connected by close sketches.

    Each document is returned at most once, and is omitted if its sketch rules out every match here.
    """
    tile_hash = hash(tuple(tile["tile"][0].as_py().values()))
    tile = tile.drop_columns("tile").sort_by("side")
    sides, components, sizes = (
        tile[column].to_numpy() for column in ("side", "part", "n_shingles")
    )
    sketches = PortableSketches(tile["sketch"])
    groups = np.arange(len(tile))
    counts = pc.list_value_length(tile["earlier_homes"]).to_numpy()
    earlier_buckets = Ragged(
        pc.list_flatten(tile["earlier_homes"]).to_numpy(), sizes_to_bounds(counts)
    )

    def shares_earlier_bucket(i: int, others: np.ndarray) -> np.ndarray:
        other_buckets = earlier_buckets.values[
            concat_ranges(earlier_buckets.bounds[others], counts[others])
        ]
        return (
            np.diff(
                sizes_to_bounds(np.isin(other_buckets, earlier_buckets.of(i)))[
                    sizes_to_bounds(counts[others])
                ]
            )
            > 0
        )

    for i, others in iter_candidate_pairs(sides, components):
        others = others[groups[others] != groups[i]]
        others = others[similarity.may_hold(0, sizes[i], sizes[others])]
        distances = sketches.distances(i, others)
        neighbours = others[similarity.may_hold(distances, sizes[i], sizes[others])]
        if len(neighbours):
            groups[
                np.isin(
                    groups, groups[neighbours[~shares_earlier_bucket(i, neighbours)]]
                )
            ] = groups[i]
    buckets = mix64(groups ^ tile_hash).view(np.int64)
    members = tile.select(["row", "part", "weight"]).append_column("home", [buckets])
    return members.filter(np.bincount(groups)[groups] > 1)


def _link(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Merge the components of similar documents, across a tile's two sides or within its only side.

    Returns one edge per merged component, so there are never more edges than documents.
    """
    tile = tile.select(["side", "part", "text"]).sort_by("side")
    sides = tile["side"].to_numpy()
    initial_components = tile["part"].to_numpy()
    shingle_sets = similarity.hashed_sets(tile["text"])
    sketches = build_folded_sketches(shingle_sets)
    sizes = shingle_sets.sizes()
    components = initial_components.copy()
    texts = tile["text"].cast(pa.large_binary()).to_pylist()
    get_shingles = cache(similarity.shingles)

    def are_similar(i: int, j: int) -> bool:
        return similarity.holds(get_shingles(texts[i]), get_shingles(texts[j]))

    for i, others in iter_candidate_pairs(sides, components):
        distances = hamming_distances(sketches[i], sketches[others])
        for j in others[
            similarity.may_hold(distances, sizes[i], sizes[others])
        ].tolist():
            if components[j] != components[i] and are_similar(i, j):
                lower, higher = sorted((components[i], components[j]))
                components[components == higher] = lower
    return pa.table({"a": initial_components, "b": components}).filter(
        initial_components != components
    )
