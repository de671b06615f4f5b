"""Batch tokenization. Each text's token IDs are packed into one byte string of little-endian uint32 values."""

import string
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martloom.llm.arrays import sizes_to_offsets

ID_BYTES = 4
_WORD_CACHE_SIZE = 400_000
_PROBE_TEXT = "It's 10:45, Zoë.\n\nWell...  (maybe) NOT!? Straße__"


def encode_texts(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.BinaryArray:
    return pa.array(
        [_pack_ids(_encode_ids(tokenizer, text.as_py())) for text in texts], pa.binary()
    )


class WordEncoder:
    """A much faster equivalent of :func:`encode_texts` for tokenizers that pass :func:`supports_word_encoding`.

    Each distinct word is encoded once and stored in a bounded cache. Alphabetic words are split from trailing
    punctuation to reduce cardinality, then passed directly to the tokenizer's model, the cheapest stage of its
    pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _CharNormalizationMap(tokenizer)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        word_offsets = words.offsets
        words = words.flatten().dictionary_encode()
        segments = _split_trailing_punctuation(words.dictionary, self._spelling)
        ids_by_word = _concat_by_offsets(
            self._ids_of(segments), np.arange(0, len(segments) + 1, 2)
        )
        return _concat_by_offsets(ids_by_word.take(words.indices), word_offsets)

    def _ids_of(self, segments: pa.StringArray) -> pa.BinaryArray:
        num_cached = len(self._known)
        indexed = pa.concat_arrays([self._known, segments]).dictionary_encode()
        new_ids = pa.array(
            map(
                self._encode,
                indexed.dictionary[num_cached:].to_numpy(zero_copy_only=False),
            ),
            pa.binary(),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        self._known, self._known_ids = (
            indexed.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(indexed.indices[num_cached:])

    def _encode(self, segment: str) -> bytes:
        is_word = segment.isalpha() and unicodedata.is_normalized("NFC", segment)
        if is_word and " " not in (normalized := segment.translate(self._spelling)):
            return _pack_ids([token.id for token in self._model.tokenize(normalized)])
        return _pack_ids(_encode_ids(self._tokenizer, segment))


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether a tokenizer drops whitespace, splits letters from punctuation, and normalizes per character."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return False
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(token[0].isalpha() or len(token.split()) != 1 for token in added_tokens):
        return False
    return WordEncoder(tokenizer)(pa.array([_PROBE_TEXT])) == encode_texts(
        tokenizer, pa.array([_PROBE_TEXT])
    )


class _CharNormalizationMap(dict):
    """Lazy mapping from a code point to its normalized form within a word, or to a space if it splits the word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        (word, _), *rest = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return self.setdefault(
            code_point, word[1:-1] if not rest and word[0] == word[-1] == "a" else " "
        )


def _encode_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_trailing_punctuation(
    words: pa.StringArray, char_map: _CharNormalizationMap
) -> pa.StringArray:
    """Return two strings per word: its letters and trailing punctuation, or the whole word and an empty string."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    last_chars = pc.utf8_slice_codeunits(stems, -1)
    # Some letters end in a combining mark after normalization, which would be grouped with the punctuation.
    safe_letters = [
        char
        for char in last_chars.unique().to_pylist()
        if char.isalpha() and char_map[ord(char)] != " "
    ]
    can_split = pc.and_(
        pc.utf8_is_alpha(stems),
        pc.is_in(last_chars, pa.array(safe_letters, pa.string())),
    )
    stem_bytes = pc.binary_length(pc.if_else(can_split, stems, words)).to_numpy()
    sizes = np.column_stack(
        [stem_bytes, pc.binary_length(words).to_numpy() - stem_bytes]
    ).ravel()
    offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
    return pa.StringArray.from_buffers(len(sizes), offsets, words.buffers()[2])


def _concat_by_offsets(
    values: pa.BinaryArray, offsets: np.ndarray | pa.Array
) -> pa.BinaryArray:
    """Concatenate the values between consecutive offsets without copying the data."""
    byte_offsets = np.frombuffer(values.buffers()[1], np.int32)[np.asarray(offsets)]
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), values.buffers()[2]],
    )
