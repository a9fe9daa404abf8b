"""Find which of each text's hashed keys also occur in other texts.

There are about as many keys as words, too many for a Spark row each, so they are shuffled as arrays:

1. Texts are hash-partitioned into *packs*, batches of a few megabytes. Each pack pre-aggregates its
   keys and emits each distinct key once.
2. Keys are shuffled into buckets, which sum their counts and reply only for keys in multiple texts.
3. The replies are routed back to the originating packs.

Packs are grouped into fixed-size *regions*, each with its own buckets. With multiple regions, the
aggregation has two levels: each bucket sends its partial sums on for global aggregation and
forwards the replies to its packs. This keeps arrays long and limits skew, since a hot key
contributes at most one entry per pack within a region, or one per region globally.

Keys are truncated for the shuffle. A collision can make a unique key appear shared (a false
positive), but never causes a false negative.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.llm.arrays import Ragged, sizes_to_bounds, find_run_bounds
from trastienda.llm.corpus import get_shuffle_partitions, total

NO_PARTITION = -1

_PACK_BYTES = 4 << 20
_ROW_BYTES = 64
_PACKS_PER_BUCKET = 2
_PACKS_PER_REGION = 1 << 14
_MAX_BUCKETS = 1 << 15
_INT32_MAX = (1 << 31) - 1


class KeyStats(NamedTuple):
    """Corpus-wide statistics for an array of keys. A key has the same statistics in every pack.

    Attributes:
        counts: The frequency of each key, or 1 if it occurs in a single text.
        homes: The partition of each key: the label of one of the texts containing it, or
            `NO_PARTITION` if there is only one. Keys shared by the same texts get the same partition.
    """

    counts: np.ndarray
    homes: np.ndarray


KeyStatsLookup = Callable[[np.ndarray], KeyStats]


class _BucketLayout(NamedTuple):
    """The number of regions and the number of buckets per region."""

    regions: int
    buckets: int

    @property
    def key_bits(self) -> int:
        """The number of key bits shuffled, enough to keep collisions rare in a global bucket."""
        return 32 if self.regions == 1 else 48

    @property
    def messages(self) -> str:
        key_type = "int" if self.key_bits == 32 else "long"
        return f"sender int, bucket int, keys array<{key_type}>, counts array<int>, homes array<int>"

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Truncate keys to `key_bits` bits and store the bucket id in the bits above."""
        bucket_ids = ((keys >> 32) * self.buckets) >> 32
        return bucket_ids << self.key_bits | keys & (1 << self.key_bits) - 1

    def sent(self, short_keys: np.ndarray) -> np.ndarray:
        low_bits = short_keys & (1 << self.key_bits) - 1
        return low_bits.astype(np.int32 if self.key_bits == 32 else np.int64)


def map_with_key_stats(
    rows: DataFrame,
    extract_keys: Callable[[pa.Table], Ragged],
    transform: Callable[[pa.Table, KeyStatsLookup], pa.Table],
    schema: str,
    within_texts: bool = False,
) -> DataFrame:
    """Apply `transform` to each pack of rows, with a stats lookup for its keys from `extract_keys`.

    `rows` must have a `text` column, and its other columns must identify the row. Keys must be
    uniform 64-bit hashes. With `within_texts`, a key repeated in one text also counts as shared.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_packs = max(
        ceil(total(rows, F.octet_length("text") + _ROW_BYTES) / _PACK_BYTES),
        num_partitions,
    )
    num_regions = ceil(num_packs / _PACKS_PER_REGION)
    num_buckets = min(
        max(num_packs // num_regions // _PACKS_PER_BUCKET, num_partitions), _MAX_BUCKETS
    )
    layout = _BucketLayout(num_regions, num_buckets)
    row_hash = F.xxhash64(*rows.drop("text").columns)
    label = F.shiftrightunsigned(row_hash, 33).cast("int")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_pack() -> GroupedData:
        columns = {"pack": F.pmod(row_hash, num_packs).cast("int"), "label": label}
        return _repartition_and_group(rows.withColumns(columns), "pack")

    def build_requests(pack: pa.Table) -> pa.Table:
        return _build_pack_requests(pack, extract_keys(pack), layout, within_texts)

    def transform_pack(pack: pa.Table, answers: pa.Table) -> pa.Table:
        return transform(pack, _make_key_lookup(answers, layout)).cast(arrow_schema)

    replies_df = _aggregate_key_stats(
        group_by_pack().applyInArrow(build_requests, layout.messages), layout
    )
    return (
        group_by_pack()
        .cogroup(_repartition_and_group(replies_df, "sender"))
        .applyInArrow(transform_pack, schema)
    )


def _repartition_and_group(df: DataFrame, name: str) -> GroupedData:
    # Assign ids round-robin, since hash partitioning would give some tasks several times their share.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(num_partitions, name).groupBy(name)


def _aggregate_key_stats(requests_df: DataFrame, layout: _BucketLayout) -> DataFrame:
    def compute_replies(messages: DataFrame) -> DataFrame:
        return _repartition_and_group(messages, "bucket").applyInArrow(
            _answer_requests, layout.messages
        )

    if layout.regions == 1:
        return compute_replies(requests_df)

    def group_by_region_bucket() -> GroupedData:
        region_bucket = (
            F.col("bucket") * layout.regions + F.col("sender") % layout.regions
        )
        return _repartition_and_group(
            requests_df.withColumn("relay", region_bucket), "relay"
        )

    partial_sums_df = group_by_region_bucket().applyInArrow(
        lambda messages: _aggregate_region_bucket(messages, layout), layout.messages
    )
    cogrouped = group_by_region_bucket().cogroup(
        _repartition_and_group(compute_replies(partial_sums_df), "sender")
    )
    return cogrouped.applyInArrow(_forward_replies, layout.messages)


def _flatten_column(messages: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(messages[column]).to_numpy()


def _build_list_columns(
    bounds: np.ndarray, keys: np.ndarray, stats: KeyStats
) -> dict[str, pa.Array]:
    counts, partitions = (values.astype(np.int32) for values in stats)
    return {
        name: pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        for name, values in {
            "keys": keys,
            "counts": counts,
            "homes": partitions,
        }.items()
    }


def _build_messages(
    sender: int, target_buckets: np.ndarray, keys: np.ndarray, stats: KeyStats
) -> pa.Table:
    """Build one message for each run of keys with the same target bucket."""
    bounds = find_run_bounds(target_buckets)
    bucket_ids = target_buckets[bounds[:-1]].astype(np.int32)
    senders = np.full(len(bucket_ids), sender, np.int32)
    return pa.table(
        {
            "sender": senders,
            "bucket": bucket_ids,
            **_build_list_columns(bounds, keys, stats),
        }
    )


def _build_pack_requests(
    pack: pa.Table, keys: Ragged, layout: _BucketLayout, within_texts: bool
) -> pa.Table:
    short_keys = layout.shortened(keys.values)
    order = np.argsort(short_keys)
    short_keys = short_keys[order]
    text_indices = keys.owners()[order]
    run_bounds = find_run_bounds(short_keys)
    run_starts = run_bounds[:-1]
    counts = np.diff(run_bounds)
    if not within_texts:
        counts[
            np.minimum.reduceat(text_indices, run_starts)
            == np.maximum.reduceat(text_indices, run_starts)
        ] = 1
    stats = KeyStats(
        counts, np.minimum.reduceat(pack["label"].to_numpy()[text_indices], run_starts)
    )
    short_keys = short_keys[run_starts]
    return _build_messages(
        pack["pack"][0].as_py(),
        short_keys >> layout.key_bits,
        layout.sent(short_keys),
        stats,
    )


def _added_up(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, KeyStats]:
    """Return the unique keys, each entry's index into them, and the aggregated stats per key."""
    unique_keys, key_indices = np.unique(
        _flatten_column(messages, "keys"), return_inverse=True
    )
    counts = np.bincount(key_indices, _flatten_column(messages, "counts")).clip(
        max=_INT32_MAX
    )
    partitions = np.full(len(unique_keys), _INT32_MAX, np.int32)
    np.minimum.at(partitions, key_indices, _flatten_column(messages, "homes"))
    return unique_keys, key_indices, KeyStats(counts.astype(np.int32), partitions)


def _build_replies(messages: pa.Table, stats: KeyStats) -> pa.Table:
    """Build replies containing only each message's shared keys, given the stats for every entry."""
    shared_indices = np.flatnonzero(stats.counts > 1)
    bounds = np.searchsorted(
        shared_indices,
        sizes_to_bounds(pc.list_value_length(messages["keys"]).to_numpy()),
    )
    shared_stats = KeyStats(stats.counts[shared_indices], stats.homes[shared_indices])
    list_columns = _build_list_columns(
        bounds, _flatten_column(messages, "keys")[shared_indices], shared_stats
    )
    answers = pa.table(
        {"sender": messages["sender"], "bucket": messages["bucket"], **list_columns}
    )
    return answers.filter(np.diff(bounds) > 0)


def _answer_requests(messages: pa.Table) -> pa.Table:
    _, key_indices, (counts, partitions) = _added_up(messages)
    return _build_replies(
        messages, KeyStats(counts[key_indices], partitions[key_indices])
    )


def _aggregate_region_bucket(messages: pa.Table, layout: _BucketLayout) -> pa.Table:
    """Compute a region's partial sums for one bucket, split into `layout.regions` key ranges."""
    keys, _, stats = _added_up(messages)
    sub_buckets = (keys >> layout.key_bits - 24) * layout.regions >> 24
    target_buckets = messages["bucket"][0].as_py() * layout.regions + sub_buckets
    return _build_messages(messages["relay"][0].as_py(), target_buckets, keys, stats)


def _forward_replies(messages: pa.Table, answers: pa.Table) -> pa.Table:
    lookup_stats = _build_stats_lookup(_flatten_column(answers, "keys"), answers)
    return _build_replies(messages, lookup_stats(_flatten_column(messages, "keys")))


def _make_key_lookup(answers: pa.Table, layout: _BucketLayout) -> KeyStatsLookup:
    sizes = pc.list_value_length(answers["keys"]).to_numpy()
    bucket_ids = np.repeat(answers["bucket"].to_numpy().astype(np.uint64), sizes)
    low_bits = (
        _flatten_column(answers, "keys").astype(np.uint64) & (1 << layout.key_bits) - 1
    )
    lookup_stats = _build_stats_lookup(
        bucket_ids << layout.key_bits | low_bits, answers
    )
    return lambda keys: lookup_stats(layout.shortened(keys))


def _build_stats_lookup(shared_keys: np.ndarray, answers: pa.Table) -> KeyStatsLookup:
    order = np.argsort(shared_keys)
    # Append a sentinel greater than every key to hold the defaults for keys without a reply.
    shared_keys = np.append(
        shared_keys[order], shared_keys.dtype.type(np.iinfo(shared_keys.dtype).max)
    )
    counts = np.append(_flatten_column(answers, "counts")[order], 1)
    partitions = np.append(_flatten_column(answers, "homes")[order], NO_PARTITION)

    def lookup_stats(keys: np.ndarray) -> KeyStats:
        indices = np.searchsorted(shared_keys, keys)
        indices[shared_keys[indices] != keys] = -1
        return KeyStats(counts[indices], partitions[indices])

    return lookup_stats
