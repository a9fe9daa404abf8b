import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import EDGE_CASE_ROWS, read_sample_rows, table
from trastienda.llm.packing import Packer, Piece, assemble_sequences, pack_documents
from trastienda.llm.queries import TOKENIZER_FILE, packed_pieces
from trastienda.llm.tokenizing import Encoder


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4").tobytes() for ids in encoded]


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(i, n, 0, np.arange(n, dtype="<u4").tobytes())
        for i, n in enumerate(lengths)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    fragments = [*" \n\t\x1c\x00 ̸́eΣİ<1.中😀", "'s", "'", "It", "<|endoftext|>"]

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        encoded = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert (
                encoded.of(i).tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_token_ids_match()


@pytest.mark.parametrize("splits_accents", [False, True])
def test_encoder_matches_tokenizer_across_code_points(splits_accents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    if splits_accents:
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFD(), normalizers.Lowercase()]
        )
    templates = ("{}", "{}.", "a{}", "{}B?!")
    words = [
        template.format(chr(code)) for code in range(0x600) for template in templates
    ]
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(words))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert [encoded.of(i).tolist() for i in range(len(words))] == expected


@given(st.lists(st.integers(1, 19), max_size=60), st.integers(1, 5))
def test_packer_matches_reference_best_fit(lengths, max_open_windows):
    def free_space(window: list[int]) -> int:
        return 20 - sum(lengths[i] for i in window)

    open_windows, closed_windows = [], []
    for i, length in enumerate(lengths):
        candidates = [window for window in open_windows if free_space(window) >= length]
        if not candidates and len(open_windows) == max_open_windows:
            closed_windows.append(
                open_windows.pop(open_windows.index(min(open_windows, key=free_space)))
            )
        window = [
            *(
                open_windows.pop(open_windows.index(min(candidates, key=free_space)))
                if candidates
                else []
            ),
            i,
        ]
        (open_windows if free_space(window) else closed_windows).append(window)

    packed = list(
        Packer(20, max_open_windows, max_padding=20).pack(make_pieces(lengths))
    )
    contents = [[piece.doc_id for piece in window.pieces] for window in packed]
    assert contents[: len(closed_windows)] == closed_windows
    assert sorted(sum(contents[len(closed_windows) :], [])) == sorted(
        sum(open_windows, [])
    )


def test_selects_best_fit_window_and_closes_fullest_first():
    windows = Packer(10, open_windows=2, max_padding=10).pack(
        make_pieces([5, 7, 2, 6, 4, 5])
    )
    assert [[piece.length for piece in window.pieces] for window in windows] == [
        [7, 2],
        [6, 4],
        [5, 5],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 5), st.integers(0, 16))
def test_packs_each_token_once_within_padding_limit(
    lengths, max_open_windows, max_padding
):
    windows = list(Packer(16, max_open_windows, max_padding).pack(make_pieces(lengths)))
    assert all(0 <= window.room <= max_padding for window in windows[:-1])
    assert all(
        sum(piece.length for piece in window.pieces) == 16 - window.room
        for window in windows
    )
    pieces = sorted(piece for window in windows for piece in window.pieces)
    assert all(np.frombuffer(piece.ids, "<u4")[0] == piece.start for piece in pieces)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        p.ids for p in make_pieces(lengths)
    )


def test_edge_case_rows_round_trip_and_partial_windows_merge_across_partitions(
    odd_docs,
):
    pieces = pack_documents(
        odd_docs.repartition(5), tokenizer_path(), 2, Packer(512, 4, 0)
    )
    actual, expected = Counter(), Counter()
    for row in pieces.collect():
        indexed_tokens = enumerate(np.frombuffer(row.ids, "<u4").tolist(), row.start)
        actual.update((row.doc_id, row.doc_tokens, *pair) for pair in indexed_tokens)
    for (doc_id, _), data in zip(
        EDGE_CASE_ROWS, encode_texts([text for _, text in EDGE_CASE_ROWS])
    ):
        indexed_tokens = enumerate(np.frombuffer(data, "<u4").tolist())
        expected.update((doc_id, len(data) // 4, *pair) for pair in indexed_tokens)
    assert actual == expected
    sizes = sorted(row.n_tokens for row in assemble_sequences(pieces, 0, 512).collect())
    assert set(sizes[1:]) == {512}


def test_pads_sequences_unless_length_is_power_of_two(spark):
    token_1, token_2, pad_token = (
        token_id.to_bytes(4, "little") for token_id in (1, 2, 9)
    )
    rows = [(0, 1, token_2), (0, 0, token_1), (1, 0, token_1 * 3)]
    pieces = table(spark, rows, sequence_id="int64", offset="int64", ids="binary")
    sequences = assemble_sequences(pieces, 9, 8).orderBy("sequence_id").collect()
    assert [row.ids for row in sequences] == [
        token_1 + token_2,
        token_1 * 3 + pad_token * 5,
    ]


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs, tokenizer_path(), 2).collect() == []


def test_report_covers_documents_and_sequences_contiguously_with_bounded_padding(
    spark, small_dir
):
    doc_ids, texts = zip(*read_sample_rows(small_dir))
    encoded_docs = dict(zip(doc_ids, encode_texts(texts)))
    rows = packed_pieces(spark, small_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == doc_offsets[row.doc_id]
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == crc32(
            encoded_docs[row.doc_id][4 * row.start : 4 * doc_offsets[row.doc_id]]
        )
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(data) // 4 for doc_id, data in encoded_docs.items()
    }
    assert all(4088 <= size <= 4096 for size in sorted(sequence_lengths.values())[1:])
