"""Encode batches of texts as token ids, using a serialized `tokenizers` tokenizer."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trastienda.llm.arrays import Ragged, sizes_to_bounds, concat_ranges

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2000
_PUNCTUATION = ".,;:!?"
# Latin, Greek or Cyrillic letters with optional trailing punctuation.
# Excludes İ, which lowercases to two characters.
_PLAIN_WORD = r"^[^\PLİ\x{530}-\x{10FFFF}]+" + f"[{_PUNCTUATION}]*$"
_PROBE_TEXT = "It's  a\tprobe,\r\nof 12 wörds.\n\n Two\vmore\fÉnds "


class Encoder:
    """A tokenizer wrapper that encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a word's token ids do not depend on its context. Each
    distinct word is then encoded once and cached, until the cache is full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._encode_text, _PROBE_TEXT.split()))
        self._drops_white_space = list(per_word_ids) == self._encode_text(_PROBE_TEXT)
        self._ends_word = _word_end_flags(self._tokenizer)
        self._splits_off_marks = all(
            self._ends_word[self._encode_text(f"Word{mark}")].sum() == 2
            for mark in _PUNCTUATION
        )
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged(np.zeros(0, np.uint32), sizes_to_bounds([]))

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._drops_white_space:
            ids = [
                np.array(self._encode_text(text), np.uint32)
                for text in texts.to_pylist()
            ]
            return Ragged(
                np.concatenate(ids),
                sizes_to_bounds([len(token_ids) for token_ids in ids]),
            )

        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        encodings, encoding_indices = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = encodings.bounds[encoding_indices]
        sizes = (encodings.bounds[encoding_indices + 1] - starts)[word_indices]
        word_bounds = sizes_to_bounds(pc.list_value_length(word_lists).to_numpy())
        return Ragged(
            encodings.values[concat_ranges(starts[word_indices], sizes)],
            sizes_to_bounds(sizes)[word_bounds],
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> Ragged:
        word_list = words.to_pylist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_list)
        )
        return Ragged(np.array(encoding.ids, np.uint32), sizes_to_bounds(sizes))

    def _encode_plain_words(self, words: pa.Array) -> Ragged:
        """Encode the words as one string, which is twice as fast, and split at end-of-word tokens.

        Each word should have one such token for its letters and one for any trailing punctuation.
        Extra ones make the boundaries ambiguous, so fall back to encoding the words separately.
        """
        text = " ".join(words.to_pylist())
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        split_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        has_punctuation = np.asarray(
            pc.not_equal(pc.ascii_rtrim(words, _PUNCTUATION), words)
        )
        cumulative_ends = sizes_to_bounds(1 + has_punctuation)
        if cumulative_ends[-1] != len(split_offsets) - 1:
            return self._encode_words(words)
        return Ragged(ids, split_offsets[cumulative_ends])

    def _look_up(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return all cached and new word encodings, and each distinct input word's index into them."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        encoding_indices = np.full(len(words), -1)
        encoding_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(encoding_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(cache_misses), _PLAIN_WORD)
        )
        is_plain = is_plain & self._splits_off_marks
        plain_indices = cache_misses[is_plain]
        other_indices = cache_misses[~is_plain]
        cache_misses = np.concatenate([plain_indices, other_indices])
        encoding_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        ids = [self._ids.values]
        offsets = [self._ids.bounds]
        for indices, encode in (
            (plain_indices, self._encode_plain_words),
            (other_indices, self._encode_words),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                values, bounds = encode(
                    words.take(indices[start : start + _WORDS_PER_CALL])
                )
                ids.append(values)
                offsets.append(offsets[-1][-1] + bounds[1:])
        encodings = Ragged(np.concatenate(ids), np.concatenate(offsets))
        if (
            self._words.nbytes + encodings.values.nbytes + encodings.bounds.nbytes
            < _CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                encodings,
            )
        return encodings, encoding_indices


def _word_end_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return an end-of-word mask indexed by token id, all false without an end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        flags[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return flags
