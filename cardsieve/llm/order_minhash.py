"""Order MinHash (Marçais et al., 2019): document fingerprints sensitive to edit distance.

Each k-mer is tagged with its occurrence index, which makes repeats distinct. For each hash
function, the k-mers with the smallest hashes are selected, sorted by position and hashed as a
tuple. Two texts match on a tuple only if they contain those k-mers in the same order, so reordered
passages lower the similarity, which standard MinHash would not detect.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    lower,
    lpad,
    transform,
    zip_with,
)

from cardsieve.functions import ColumnOrName
from cardsieve.llm.arrays import splitmix64_mix
from cardsieve.llm.text import sanitise_text
from cardsieve.llm.workers import arrow_column

# Rank k-mers in batches of this size so that the ranks fit in the CPU cache.
_KMER_BATCH_SIZE = 4096
_SIGNATURE_TYPE = pa.list_(pa.int32())
_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of `tuples` hashes, each over `tuple_size` k-mers of `kmer_length` code points.

    Signatures are comparable only if they were computed with the same settings.
    """

    kmer_length: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.tuple_size, self.tuples) < 1:
            raise ValueError("kmer_length, tuple_size and tuples must be positive")

    def signature(self, text: ColumnOrName = "text") -> Column:
        """Return a text's signature as an integer array. Identical texts have equal signatures.

        A text shorter than `kmer_length`, even an empty one, is a single k-mer. Null is treated as
        empty. If a text has fewer than `tuple_size` k-mers, every tuple contains all of them.
        """
        return arrow_column(self._sign_all, _SIGNATURE_TYPE, sanitise_text(text))

    def _sign_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._sign(text.as_py()) for text in texts], _SIGNATURE_TYPE)

    def _sign(self, text: str) -> np.ndarray:
        kmers = self._numbered_kmers(text)
        digests = np.zeros(self.tuples, np.uint64)
        for selected_kmers in kmers[np.sort(self._least_positions(kmers), axis=1)].T:
            digests = splitmix64_mix(digests + selected_kmers)
        return digests.astype(np.uint32).view(np.int32)

    def _numbered_kmers(self, text: str) -> np.ndarray:
        """Return a 32-bit hash of each (k-mer, occurrence index) pair, in text order."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        length = min(self.kmer_length, len(code_points))
        hashes = np.full(len(code_points) - length + 1, length + 1, np.uint64)
        for shift in range(length):
            hashes *= _MULTIPLIER
            hashes += code_points[shift : shift + len(hashes)]

        # Pack the position into the low 32 bits so that one sort orders by k-mer, then position.
        positions = np.arange(len(hashes), dtype=np.uint64)
        sorted_keys = np.sort(splitmix64_mix(hashes) & ~_LOW_32_BITS_MASK | positions)
        kmers = sorted_keys & ~_LOW_32_BITS_MASK
        group_starts = positions.copy()
        group_starts[1:] *= kmers[1:] != kmers[:-1]
        occurrences = positions - np.maximum.accumulate(group_starts)
        pair_hashes = np.empty(len(hashes), np.uint32)
        pair_hashes[(sorted_keys & _LOW_32_BITS_MASK).view(np.int64)] = splitmix64_mix(
            kmers | occurrences
        )
        return pair_hashes

    @cached_property
    def _permutations(self) -> np.ndarray:
        """One odd multiplier per tuple, each defining a permutation of the 32-bit integers."""
        seed_hash = splitmix64_mix(np.array([self.seed + 1]).astype(np.uint64))
        multipliers = splitmix64_mix(
            seed_hash + np.arange(self.tuples, dtype=np.uint64)
        )
        return (multipliers.astype(np.uint32) | 1)[:, None]

    def _least_positions(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` smallest k-mers under each permutation."""
        tuple_indices = np.arange(self.tuples)
        min_positions = []
        for start in range(0, len(kmers), _KMER_BATCH_SIZE):
            ranks = self._permutations * kmers[start : start + _KMER_BATCH_SIZE]
            for _ in range(min(self.tuple_size, ranks.shape[1])):
                positions = ranks.argmin(axis=1)
                ranks[tuple_indices, positions] = _LOW_32_BITS_MASK
                min_positions.append(start + positions)
        candidates = np.stack(min_positions, axis=1)
        if len(min_positions) <= self.tuple_size:
            return candidates
        order = np.argsort(
            self._permutations * kmers[candidates], axis=1, kind="stable"
        )
        return np.take_along_axis(candidates, order[:, : self.tuple_size], axis=1)


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching tuples, from 0 to 1, or null if either signature is null."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return array_size(array_remove(matches, False)) / array_size(left)


def to_hex(signature: ColumnOrName) -> Column:
    """Format a signature as a string with eight lowercase hex digits per tuple."""
    digits = transform(
        signature, lambda x: lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))
