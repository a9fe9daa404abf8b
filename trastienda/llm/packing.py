"""Online, bounded-space bin packing of tokenised documents into training sequences.

Each task keeps a fixed number of windows open and assigns each document to the best-fitting one.
If it fits in none, the fullest is closed (Csirik and Johnson's bounded-space best fit). At the end,
the task merges its open windows, and its leftover window is merged with those of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trastienda.llm import corpus
from trastienda.llm.tokenizing import Encoder

ID_BYTES = 4

_WINDOWS_PER_BATCH = 256
_LEFTOVERS_PER_MERGE = 1024
# A sequence id holds the task's partition id in the high 32 bits and a counter in the low 32 bits.
_TASK_SHIFT = 32
_FIRST_MERGED_ID = 1 << 31
_PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)
_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A slice of a document's token ids from offset `start`, as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(start=self.start + start, ids=ids)


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass(frozen=True)
class Packer:
    """Bounded-space best-fit bin packer.

    Attributes:
        capacity: Sequence length in tokens. Longer documents are split into full sequences first.
        open_windows: Maximum number of sequences a task keeps open at once.
        max_padding: A window about to close with more free space than this is first filled with a
            prefix of the document that did not fit. Set to `capacity` to disable this splitting.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, max_padding at least 0"
            )

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Yield windows as they close. Only the final leftover window may exceed `max_padding`."""
        windows: list[Window] = []
        for piece in pieces:
            for start in range(0, piece.length, self.capacity):
                chunk = piece.part(start, start + self.capacity)
                yield from self._place(chunk, windows, self.open_windows)
        while len(windows) > 1:
            for piece in windows.pop().pieces:
                yield from self._place(piece, windows, 1)
        for window in windows:
            yield replace(window, is_leftover=True)

    def _place(
        self, piece: Piece, windows: list[Window], max_open: int
    ) -> Iterator[Window]:
        """Add a piece to `windows` (sorted by free space), opening one only while below `max_open`."""
        while (
            best_fit := bisect_left(windows, piece.length, key=_get_remaining_capacity)
        ) == len(windows):
            if len(windows) < max_open or piece.length == self.capacity:
                windows.append(Window(self.capacity))
                continue
            fullest = windows.pop(0)
            if (free_space := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        window = windows.pop(best_fit)
        window.add(piece)
        if window.room:
            insort(windows, window, key=_get_remaining_capacity)
        else:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Return one row per packed piece: the `Piece` fields, its `sequence_id` and its `offset`.

    `eos_id` is appended to every document, so a null or empty text yields only that token. Every
    row is packed, even if its id is null or duplicated; other columns are dropped. Sequence ids are
    unique but not consecutive, and which pieces share a sequence depends on input partitioning.
    Ties between equally full sequences, to fill or to close, go to the first to reach that size.
    Texts are never truncated. Empty input gives empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Workers reuse broadcast values across tasks, so this also preserves the encoder's cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in filter(len, batches):
            encoded = tokenizer_broadcast.value["encoder"].encode(batch["text"])
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = encoded.of(i).astype("<u4", copy=False)
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_to_batches(
            packer,
            encode_documents(batches),
            TaskContext.get().partitionId() << _TASK_SHIFT,
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        pieces = [Piece(**row) for row in rows.select(Piece._fields).to_pylist()]
        pieces.sort(key=lambda piece: -piece.length)
        first_id = (
            rows["sequence_id"][0].as_py() >> _TASK_SHIFT << _TASK_SHIFT
            | _FIRST_MERGED_ID
        )
        return pa.Table.from_batches(
            _pack_to_batches(packer, pieces, first_id), _PIECES
        )

    schema = from_arrow_schema(_PIECES)
    texts = corpus.select_keyed_texts(docs).select("row.doc_id", "text")
    packed = corpus.store(texts.mapInArrow(pack_partition, schema))
    merge_group = F.floor(
        F.shiftright("sequence_id", _TASK_SHIFT) / _LEFTOVERS_PER_MERGE
    )
    merged = (
        packed.where("is_leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def _pack_to_batches(
    packer: Packer, pieces: Iterable[Piece], first_id: int
) -> Iterator[pa.RecordBatch]:
    windows = enumerate(packer.pack(pieces), first_id)
    while batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in batch:
            offsets = accumulate((piece.length for piece in window.pieces), initial=0)
            for piece, offset in zip(window.pieces, offsets):
                rows.append((*piece, sequence_id, offset, window.is_leftover))
        yield pa.record_batch(list(map(list, zip(*rows))), _PIECES)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, piece `offsets` and token `ids`.

    The ids are padded to `capacity` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", ids)
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    padded = F.rpad(
        "ids", capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded).alias("ids"),
    )
