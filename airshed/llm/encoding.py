"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airshed.llm.words import TokenizedTexts, lengths_to_bounds

_IDS = pa.list_(pa.uint32())
_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
# A rare word used as a separator, marking the end of each word's ids when a batch is encoded in one call.
_DIVIDER = "^"


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
        return np.concatenate(ids), lengths_to_bounds(
            np.array([len(text_ids) for text_ids in ids])
        )


class WordEncoder(Encoder):
    """A caching encoder for tokenizers that split on whitespace and discard it.

    With such a tokenizer, a text's ids are the concatenation of its words' ids. Encoding each distinct word once
    and caching up to about a million of the most frequent gives the same ids as :class:`Encoder` several times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        sample_text = "It's a  Test,\t(twice)\r\n42\x0bover\x0cagain."
        if self._ids(f" {sample_text} ") != [
            token for word in sample_text.split() for token in self._ids(word)
        ]:
            raise ValueError(
                "This tokenizer keeps white space, so it cannot encode word by word."
            )
        self._divider = self._ids(_DIVIDER)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        cache_indices = self._learn(words.vocabulary)
        self._uses[cache_indices] += np.bincount(words.codes)
        encoded = self._word_ids.take(cache_indices).take(words.codes)
        if len(self._uses) > _REMEMBERED_WORDS:
            retained_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: _REMEMBERED_WORDS * 3 // 4]
            )
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices]
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word in ``vocabulary``."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        encoded_batches = [
            self._encode_words(word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, *encoded_batches])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = np.array(self._ids(f" {_DIVIDER} ".join([*words, ""])), np.uint32)
        is_separator = np.isin(ids, self._divider)
        if len(self._divider) != 1 or is_separator.sum() != len(words):
            return pa.array([self._ids(word) for word in words], _IDS)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids[~is_separator])
