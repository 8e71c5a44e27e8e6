"""Encoding of texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hoopcast.llm.arrays import get_bytes_and_offsets
from hoopcast.llm.words import split_on_whitespace

ID_BYTES = 4
MAX_CACHED_WORDS = 500_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = "!#$%&)*,.:;?"


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer that is sent to the executors, and its end-of-document token id.

    Set ``by_word`` if the tokenizer splits on and discards whitespace, treats a run of letters as
    one word, and separates it from trailing punctuation. Each task then encodes every distinct word
    only once, which produces the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        by_word: bool = False,
        tokenizer_dir: str | None = None,
    ) -> Vocabulary:
        """Load a tokenizer JSON file from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


class ChunkEncoder:
    """Tokenizes chunks of texts within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = (
            _WordTokenCache(self._tokenizer) if vocabulary.by_word else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and text offsets."""
        if self._vocabulary.by_word:
            spaced_texts = pc.replace_substring_regex(
                texts, f"([{_LETTERS}])([{_PUNCTUATION}])", r"\1 \2"
            )
            words, row_idx = split_on_whitespace(spaced_texts)
            dict_encoded = pc.dictionary_encode(words)
            data, offsets = get_bytes_and_offsets(
                self._word_ids.of(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[np.searchsorted(row_idx, np.arange(len(texts) + 1))]
        else:
            packed_ids = [
                _encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()
            ]
            data, offsets = get_bytes_and_offsets(
                pa.array(packed_ids, pa.large_binary())
            )
        offsets = offsets // ID_BYTES
        ids = np.insert(data.view(np.uint32), offsets[1:], self._vocabulary.end_id)
        return ids, offsets + np.arange(len(offsets))


class _WordTokenCache(dict):
    """A cache that maps words to their packed token ids.

    Normalising and pre-tokenizing a word costs more than tokenizing it. The result of those steps
    is therefore precomputed for each Latin letter, and words made up of only those letters are
    passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._is_plain = re.compile(f"[{_LETTERS}]+").fullmatch
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._spelling = {
            code_point: tokenizer.pre_tokenizer.pre_tokenize_str(
                normalize(chr(code_point))
            )[0][0]
            for code_point in range(256)
            if self._is_plain(chr(code_point))
        }

    def of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word."""
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        return pa.array(list(map(self.__getitem__, word_list)), pa.large_binary())

    def __missing__(self, word: str) -> bytes:
        if self._is_plain(word):
            tokens = self._tokenize(word.translate(self._spelling))
            packed_ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            packed_ids = _encode_to_bytes(self._tokenizer, word)
        self[word] = packed_ids
        return packed_ids


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()
