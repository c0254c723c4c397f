"""Batched text normalisation, word splitting and hashing."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count
from xxhash import xxh64_intdigest

from cardsieve.functions import ColumnOrName
from cardsieve.llm.arrays import lengths_to_offsets, chunk_by_size
from cardsieve.llm.workers import arrow_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Same seed as Spark's `xxhash64`, so that Python and JVM hashes match.
HASH_SEED = 42
# Word-level processing uses about 30x the memory of the input text, so limit the batch size.
TEXT_BATCH_BYTES = 2 << 20

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_UNICODE_PUNCTUATION = "“”„‘’«»…–—¿¡\u00a0"


def sanitise_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case ASCII letters only. Arrow does this many times faster than `translate`."""
    return arrow_column(lambda texts: pc.ascii_lower(texts), pa.string(), text)


def text_batch_slices(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_word)
    return (
        words.filter(is_word) if len(empty_indices) else words
    ), offsets - np.searchsorted(empty_indices, offsets)


def split_alphanumeric_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded alphanumeric words of all texts, and per-text offsets."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words, offsets = split_words(pa.array(cleaned, pa.binary()).view(pa.string()))
    return words.dictionary_encode(), offsets


def normalise_words(words: pa.Array) -> pa.Array:
    """Lower-case words and trim surrounding non-ASCII punctuation such as quotes and dashes."""
    return pc.utf8_lower(pc.utf8_trim(words, _UNICODE_PUNCTUATION))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )
