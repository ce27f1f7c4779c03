"""Encode texts as token ids with a `tokenizers` vocabulary."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from regulars.llm.batches import TokenizedTexts, to_list_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maximum number of distinct words to cache (about 25 MB). The first words seen are cached, which
# covers the common ones; the rest are re-encoded whenever they appear.
REMEMBERED_WORDS = 690_000

# Uncached words are encoded in batches, joined by a separator marker, which halves their cost.
_WORDS_PER_CALL = 32
_MARKER = "~"
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûü"
_SPACING_PROBE = " It's  a\ttest,\n\nOK? 12 34\r\n\x0b\x0cé ́ . "


class Encoder:
    """Encodes texts without special tokens, as little-endian unsigned 32-bit ids.

    If the tokenizer discards whitespace, words are encoded independently and cached, which gives
    the same ids many times faster. Otherwise each text is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        probes = _SPACING_PROBE, *_SPACING_PROBE.split()
        text_ids, *word_ids = (
            _encode_to_bytes(self._tokenizer, probe) for probe in probes
        )
        self._mark = np.frombuffer(
            _encode_to_bytes(self._tokenizer, _MARKER), TOKEN_ID_DTYPE
        )
        self._by_word = text_ids == b"".join(word_ids) and len(self._mark) == 1
        self._plain = _build_plain_word_tokenizer(self._tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                [_encode_to_bytes(self._tokenizer, t) for t in texts.to_pylist()],
                pa.binary(),
            )
        words = TokenizedTexts(texts)
        dict_encoded = words.strings().cast(pa.binary()).dictionary_encode()
        word_ids = self._ids_of_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(to_list_array(word_ids, words.bounds), b"")

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the batch, not the reverse, to build the smaller hash table.
        indices = pc.index_in(self._known_words, words)
        hit_ids = self._known_ids.filter(indices.is_valid())
        hit_indices = indices.drop_null()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices.to_numpy()] = False
        new_words = words.filter(is_new)
        new_ids = self._ids_of_new(new_words)
        if free_slots := REMEMBERED_WORDS - len(self._known_words):
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words[:free_slots]]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids[:free_slots]])
        order = np.argsort(np.append(hit_indices.to_numpy(), np.flatnonzero(is_new)))
        return pa.concat_arrays([hit_ids, new_ids]).take(order)

    def _ids_of_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), f"^[{_PLAIN_LETTERS}]+$"
        )
        ids = pa.nulls(len(words), pa.binary())
        for tokenizer, mask in (self._plain, is_plain), (
            self._tokenizer,
            pc.invert(is_plain),
        ):
            selected = words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            encoded = []
            for start in range(0, len(selected), _WORDS_PER_CALL):
                encoded += self._ids_of_each(
                    tokenizer, selected[start : start + _WORDS_PER_CALL]
                )
            ids = pc.replace_with_mask(ids, mask, pa.array(encoded, pa.binary()))
        return ids

    def _ids_of_each(self, tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
        ids = _encode_to_bytes(tokenizer, f" {_MARKER} ".encode().join(words).decode())
        marker_offsets = (
            np.flatnonzero(np.frombuffer(ids, TOKEN_ID_DTYPE) == self._mark)
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(marker_offsets) != len(words) - 1:
            # A word contains the marker itself, so fall back to encoding one word at a time.
            return [_encode_to_bytes(tokenizer, word.decode()) for word in words]
        bounds = [-TOKEN_ID_DTYPE.itemsize, *marker_offsets.tolist(), len(ids)]
        return [
            ids[offset + TOKEN_ID_DTYPE.itemsize : end]
            for offset, end in pairwise(bounds)
        ]


def _build_plain_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer for the same model that skips normalisation and regex splitting.

    Falls back to `tokenizer` if the two encode plain letters differently.
    """
    minimal = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    minimal.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join(
        [_PLAIN_LETTERS, _MARKER, *_PLAIN_LETTERS, *filter(str.isalpha, added_tokens)]
    ).lower()
    return (
        minimal
        if _encode_to_bytes(minimal, probe) == _encode_to_bytes(tokenizer, probe)
        else tokenizer
    )


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
