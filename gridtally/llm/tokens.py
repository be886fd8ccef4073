"""Converts texts to token ids with a ``tokenizers`` vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from gridtally.llm.batches import to_binary_array, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_MAX_CACHE_BYTES = 96 * 2**20
_BYTES_PER_CACHE_ENTRY = 130
_WORDS_PER_LINE = 256
_SPACE = 0x20
# UTF-8 lead bytes that cannot start a whitespace character; Unicode spaces start with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > _SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without adding special tokens, packed as little-endian uint32.

    A byte-level tokenizer always starts a new token at a space that precedes a visible character. Texts are split at
    those spaces, and each word's ids are stored in a bounded cache. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_before_spaces(self._tokenizer)
            else None
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text. Invalid UTF-8 is decoded as the replacement character."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if self._token_bytes is None:
            return [np.array(self._ids(text), ID_TYPE).tobytes() for text in texts]
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)

        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids = pa.array(self._look_up(_as_list(words.dictionary)), pa.large_binary())
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(split_offsets, text_offsets), ids.take(words.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses, self._encode_new([words[index] for index in cache_misses])
        ):
            ids[index] = self._known[words[index]] = encoded
        return ids

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """Encode words joined into long lines, which halves the cost, then split the ids per word by byte offset."""
        data = b"".join(words)
        offsets = sizes_to_offsets([len(word) for word in words])
        is_line_start = ~_safe_split_mask(data)[offsets] | (
            np.diff(offsets, append=0) < 2
        )
        is_line_start[::_WORDS_PER_LINE] = True
        ids_by_line = (
            self._ids(data[start:end])
            for start, end in pairwise(offsets[is_line_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(ids_by_line), ID_TYPE)
        self._known_bytes += (
            _BYTES_PER_CACHE_ENTRY * len(words) + len(data) + ids.nbytes
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return _as_list(to_binary_array(ids.tobytes(), token_offsets * ID_BYTES))

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces followed by a visible character."""
    byte_values = np.frombuffer(data, np.uint8)
    space_offsets = np.flatnonzero(byte_values[:-1] == _SPACE)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[space_offsets] = _IS_VISIBLE_LEAD_BYTE.take(
        byte_values.take(space_offsets + 1)
    )
    return is_safe


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )
