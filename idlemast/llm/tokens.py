"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from idlemast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    release_unused_memory,
    slice_by_bytes,
)

# Concatenated token ids, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_SLICE_BYTES = 2**19
# Bytes of text split into words per batch, and the size limit of the stem-to-ids cache shared across batches.
_SPLIT_BYTES = 2**23
_TOKEN_CACHE_BYTES = 2**23
_PLAIN_LETTERS = ascii_lowercase + "".join(
    letter for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()
)
_PUNCTUATION_PROBE = " ".join(f"ab{mark}{mark}" for mark in punctuation)
_PROBE_TEXT = f"The  cat's\tÉté, was\n\nNOT 12.5%!! a.b. e\u0301 ... {_PLAIN_LETTERS}.,;:!? {_PUNCTUATION_PROBE} 漢字. \r\f\v end"


class TokenCache:
    """Cache of token ids for previously encoded strings. It is cleared once it exceeds its size limit."""

    def __init__(self, dtype: np.dtype) -> None:
        self._empty = (
            pa.array([], pa.string()),
            np.empty(0, dtype),
            np.zeros(1, np.int64),
        )
        self._entries = self._empty

    def ids_of(
        self, strings: pa.Array, encode: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        """Return the token ids of ``strings``, which must be distinct. Only cache misses are passed to ``encode``."""
        is_full = sum(part.nbytes for part in self._entries) > _TOKEN_CACHE_BYTES
        keys, ids, offsets = self._empty if is_full else self._entries
        strings = strings.cast(keys.type)
        indices = (
            pc.index_in(strings, keys, memory_pool=pa.system_memory_pool())
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = strings.filter(indices < 0)
        indices[indices < 0] = np.arange(len(misses)) + len(keys)
        new_ids, new_offsets = encode(misses)
        ids, offsets = np.concatenate([ids, new_ids]), np.concatenate(
            [offsets[:-1], new_offsets + len(ids)]
        )
        self._entries = pa.concat_arrays([keys, misses]), ids, offsets
        lengths = offsets[indices + 1] - offsets[indices]
        return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(
            lengths
        )


class Encoder:
    """Tokenizer wrapper that appends ``end_id`` to every text and adds no other special tokens.

    Many tokenizers lowercase the text, drop whitespace and split before punctuation. For these, a word's ids do not
    depend on context, so each distinct word is encoded only once, which is several times faster. A probe text detects
    whether the tokenizer supports this fast path; otherwise whole texts are encoded.

    A tokenizer never releases all of its memory, so each process should reuse one encoder across tasks.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._lexicon = TokenCache(self.dtype)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            next(self._by_word(probe))[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Yield token ids in small batches of complete texts. Null texts are treated as empty."""
        texts = texts.fill_null("")
        whole_text_batches = map(self._whole, slice_by_bytes(texts, _SLICE_BYTES))
        by_word_batches = chain.from_iterable(
            map(self._by_word, slice_by_bytes(texts, _SPLIT_BYTES))
        )
        for ids, offsets in (
            by_word_batches if self.by_word and len(texts) else whole_text_batches
        ):
            yield np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

    def _whole(self, texts: pa.Array) -> EncodedBatch:
        ids, offsets = array("I"), array("q", [0])
        for batch in _iter_string_batches(texts):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)

    def _by_word(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        release_unused_memory()
        # Unlike Arrow's default pool, the system pool returns large buffers to the OS as soon as they are freed.
        pool = pa.system_memory_pool()
        word_lists = [
            pc.ascii_split_whitespace(part, memory_pool=pool)
            for part in slice_by_bytes(texts, _SLICE_BYTES)
        ]
        word_offsets = [
            lengths_to_offsets(words.value_lengths().to_numpy()) for words in word_lists
        ]
        # All resulting chunks share the same dictionary.
        dict_chunks = pc.dictionary_encode(
            pa.chunked_array([words.flatten() for words in word_lists]),
            memory_pool=pool,
        ).chunks
        del word_lists
        release_unused_memory()
        token_ids, token_offsets = self._words(dict_chunks[0].dictionary)
        release_unused_memory()
        # Store each word's start and length contiguously, so looking up both costs only one CPU cache miss.
        spans = np.column_stack([token_offsets[:-1], np.diff(token_offsets)]).astype(
            np.int32
        )
        for words, offsets in zip(dict_chunks, word_offsets, strict=True):
            starts, lengths = spans.take(words.indices.to_numpy(), axis=0).T
            yield token_ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(
                lengths
            )[offsets]

    def _words(self, words: pa.Array) -> EncodedBatch:
        """Encode distinct words. Plain words split into a letter stem, shared by variants, and trailing punctuation."""
        lowered = pc.ascii_lower(words)
        is_plain = pc.match_substring_regex(
            lowered, f"^[{_PLAIN_LETTERS}]+[{re.escape(punctuation)}]*$"
        )
        stems = pc.if_else(
            is_plain, pc.ascii_rtrim(lowered, punctuation), ""
        ).dictionary_encode()
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(lowered, _PLAIN_LETTERS), words
        ).dictionary_encode()
        stem_ids, stem_offsets = self._lexicon.ids_of(stems.dictionary, self._stems)
        remainder_ids, remainder_offsets = self._whole(remainders.dictionary)
        release_unused_memory()
        offsets = np.concatenate([stem_offsets[:-1], remainder_offsets + len(stem_ids)])
        part_indices = np.column_stack(
            [
                stems.indices.to_numpy(),
                remainders.indices.to_numpy() + len(stems.dictionary),
            ]
        ).ravel()
        lengths = np.diff(offsets)[part_indices]
        return (
            np.concatenate([stem_ids, remainder_ids])[
                concat_ranges(offsets[part_indices], lengths)
            ],
            lengths_to_offsets(lengths)[::2],
        )

    def _stems(self, stems: pa.Array) -> EncodedBatch:
        """Encode lowercase stems. They need no normalization or splitting, only mapping to the model's alphabet."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in _PLAIN_LETTERS
            if pre_tokenizer
        }
        ids, offsets = array("I"), array("q", [0])
        for stem in chain.from_iterable(_iter_string_batches(stems)):
            for token in tokenize(stem if stem.isascii() else stem.translate(char_map)):
                ids.append(token.id)
            offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)


def _iter_string_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in small batches of Python strings, which use several times more memory than Arrow strings."""
    for start in range(0, len(texts), 1000):
        yield texts.slice(start, 1000).to_numpy(zero_copy_only=False).tolist()
