"""Vectorized tokenization of text chunks that avoids creating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    expand_runs,
    get_bytes_and_offsets,
    octets,
    sizes_to_offsets,
    mix64,
)

_SPACE, _LETTER, _MARK = range(3)
_BYTE_TO_CLASS = np.full(256, _MARK, np.uint8)
_BYTE_TO_CLASS[: ord(" ") + 1] = _SPACE
_BYTE_TO_CLASS[list((string.ascii_letters + string.digits).encode())] = _LETTER
_BYTE_TO_CLASS[128:] = _LETTER

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"
# Scripts written without spaces. Their characters all take at least three bytes in UTF-8.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MIN_THREE_BYTE_LEAD = 0xE0
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty tokens with their row indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    row_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        (tokens, row_idx)
        if non_empty.all()
        else (tokens.filter(non_empty), row_idx[non_empty])
    )


@dataclass(frozen=True)
class TokenizedChunk:
    """The lowercased alphanumeric tokens, in any script, of a chunk of texts."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # The tokens of text ``i`` span the index range ``offsets[i]:offsets[i + 1]``.
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, punctuation: bool = False, by_character: bool = False
    ) -> TokenizedChunk:
        """Tokenize the texts.

        With ``punctuation``, runs of ASCII punctuation are also tokens. With ``by_character``,
        scripts written without spaces are split into one token per character.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
        )
        data, text_offsets = get_bytes_and_offsets(normalized)
        if by_character and data.max(initial=0) >= _MIN_THREE_BYTE_LEAD:
            spaced = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
            data, text_offsets = get_bytes_and_offsets(spaced)
        byte_class = _BYTE_TO_CLASS.take(data)
        is_boundary = np.append(mark_run_starts(byte_class), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_class = byte_class[boundaries[:-1]]
        token_runs = np.flatnonzero(
            run_class != _SPACE if punctuation else run_class == _LETTER
        )
        starts = boundaries[token_runs]
        lengths = boundaries[token_runs + 1] - starts
        return cls(octets(data), starts, lengths, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, stable across processes."""
        hashes = mix64(
            self.octets[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_tokens = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_tokens] - 1) // 8
        token_idx, block_idx = expand_runs(n_extra_blocks)
        token_idx = long_tokens[token_idx]
        byte_offsets = 8 * (block_idx + 1)
        block_masks = _PREFIX_MASKS[
            np.minimum(self.lengths[token_idx] - byte_offsets, 8)
        ]
        block_hashes = mix64(
            self.octets[self.starts[token_idx] + byte_offsets] & block_masks
        )
        positional_hashes = mix64(
            block_hashes + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_tokens] += np.add.reduceat(
            positional_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def stem_hashes(self, token_idx: np.ndarray, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` (max 8) of the given tokens, which must be at least that long."""
        return mix64(~(self.octets[self.starts[token_idx]] & _PREFIX_MASKS[n_bytes]))


def compute_ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive words."""
    ngram_hashes = word_hashes[: max(len(word_hashes) - n + 1, 0)]
    for offset in range(1, n):
        ngram_hashes = (
            mix64(ngram_hashes) + word_hashes[offset : offset + len(ngram_hashes)]
        )
    return ngram_hashes
