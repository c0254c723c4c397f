"""Encoding of texts as token ids with a pretrained `tokenizers` vocabulary."""

import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardsieve.llm.arrays import lengths_to_offsets
from cardsieve.llm.text import hash_strings, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Memory budget for each Python worker's token cache, which uses about 50 bytes per word.
MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WHITE_SPACE_PROBE = " It's  2 café\t's,\nso-called\x0bWORDS\x0c10 .\r\n \u0301end "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(f"pass the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(directory, name)


class _TokenCache:
    """Caches token ids per word in flat arrays, which use a third of the memory of a dict."""

    def __init__(self) -> None:
        # The empty string is never a word. It is a trailing sentinel that keeps lookups in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def find(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        indices = self._places[np.searchsorted(self._hashes, hash_strings(words))]
        return pc.if_else(
            pc.equal(self._words.take(indices), words), self._ids.take(indices), None
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Add new words and their token ids, unless the cache is full."""
        arrays = self._hashes, self._places, self._words, self._ids
        if sum(array.nbytes for array in arrays) >= MEMO_BYTES:
            return
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._ids = pa.concat_arrays([self._ids, ids])


class Encoder:
    """A tokenizer that can be sent to workers, and never truncates, pads or adds special tokens.

    If the vocabulary ignores whitespace, a text's ids are the concatenated ids of its words. Each
    word is then encoded once and cached, which is about ten times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._memo = _TokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if not self._ignores_white_space:
            id_lists = self._encode_whole(texts.to_pylist())
            return np.fromiter(chain(*id_lists), TOKEN_ID_DTYPE), lengths_to_offsets(
                [len(ids) for ids in id_lists]
            )
        words, word_offsets = split_words(texts)
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        _, offsets_buffer, data_buffer = encoded.buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(encoded) + 1)
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.frombuffer(data_buffer, TOKEN_ID_DTYPE, token_offsets[-1]),
            token_offsets[word_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        text_ids, *ids_per_word = self._encode_whole(
            [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        return text_ids == list(chain(*ids_per_word))

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Expects distinct words."""
        cached_ids = self._memo.find(words)
        is_miss = cached_ids.is_null()
        new_words, encoded = words.filter(is_miss), []
        for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, range(len(batch) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            encoded += (
                ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            )
        new_ids = pa.array(encoded, pa.binary())
        self._memo.add(new_words, new_ids)
        return pc.replace_with_mask(cached_ids, is_miss, new_ids).cast(
            pa.large_binary()
        )
