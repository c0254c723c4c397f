"""Compute the corpus-wide count of the n-gram ending at each token, without a row per token.

Texts are stored as blocks of hashed tokens. For each n-gram order, a block sends its distinct
n-grams and their local counts to the shards that own their hash ranges. Each shard sums the counts
across blocks and responds with the totals in request order. An n-gram is shuffled once per block
regardless of frequency, and hashing balances the shards, so there are no hot keys and no pruning.

Block and shard counts both grow with the corpus, so all-to-all requests would grow quadratically.
When there are too many shards, blocks route their requests through relays. A relay merges the
requests of several blocks for one hash range, queries the shards in that range as if it were a
block itself, and passes the totals back. The counts are the same with or without relays.
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from cardsieve.llm.arrays import lengths_to_offsets, splitmix64_mix
from cardsieve.llm.text import hash_strings, text_batch_slices, split_words
from cardsieve.llm.workers import Batches, map_batches
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.workspace import Workspace

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 2_000_000
# Maximum requests per block or relay, so that each request still holds a few hundred n-grams.
MAX_FAN_OUT = 4096
# These sentinels cannot be real words, since words contain no whitespace.
_BEGIN, _END = hash_strings(pa.array([" begin ", " end "]))
_MULTIPLIER = 0x9E3779B97F4A7C15
# Packed values are already compressed, and so large that the page size must be checked every row.
_PACKED_WRITE_OPTIONS = {"compression": "none", "parquet.page.size.row.check.min": "1"}
_REQUEST_SCHEMA = (
    "shard long, block int, part long, first long, gaps binary, counts binary"
)
_RESPONSE_SCHEMA = "block int, shard long, trained binary, kept binary"


class DataSplit(IntEnum):
    """The split a text belongs to. `KEPT` and `DELETED` together form the training set."""

    KEPT = 0
    DELETED = 1
    SCORED_ONLY = 2


class NgramCounts(NamedTuple):
    """Count responses per `block`, `order` and `shard`, and the training vocabulary size."""

    answers: DataFrame
    n_words: int


class Routing(NamedTuple):
    """A routing tree that splits the hash space into `fan_out` ranges at each of its `levels`."""

    fan_out: int
    levels: int

    @classmethod
    def to_reach(cls, n_shards: int) -> "Routing":
        """Return the shallowest tree with at least `n_shards` leaves. Inner levels are relays."""
        levels = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
        return cls(next(n for n in count(1) if n**levels >= n_shards), levels)


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers, byte-shuffled so that small or sorted values compress well."""
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into a uint64 array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.ascontiguousarray(planes.T).view(f"<u{packed[0]}").ravel().astype(np.uint64)
    )


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack(packed) for packed in column.to_pylist()])


class Block(NamedTuple):
    """Whole texts, stored as `lengths` and `tokens` that index a sorted `vocabulary` of hashes."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Block":
        """Lowercase ASCII letters, split into words and append an end token to each text."""
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        hashes = np.append(hash_strings(encoded.dictionary), _END)
        vocabulary, inverse = np.unique(hashes, return_inverse=True)
        tokens = np.insert(
            inverse[encoded.indices.to_numpy()], offsets[1:], inverse[-1]
        )
        return cls(np.diff(offsets) + 1, vocabulary, tokens)

    @classmethod
    def of_row(cls, row: dict) -> "Block":
        """Deserialize a block from a stored row."""
        lengths, vocabulary, tokens = (unpack(row[name]) for name in cls._fields)
        return cls(lengths.view(np.int64), vocabulary, tokens.view(np.int64))

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Texts are left-padded."""
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(1, order):
            hashes = splitmix64_mix(
                self.preceding(hashes, _BEGIN) * _MULTIPLIER + word_hashes
            )
        return hashes

    def counts(self, answers: pa.Table, order: int, column: str) -> np.ndarray:
        """Look up each token's n-gram count in the shard responses for this block."""
        responses = answers.filter(pc.field("order") == order).sort_by("shard")
        indices = (
            np.unique(self.ngrams(order), return_inverse=True)[1]
            if order > 1
            else self.tokens
        )
        return _unpack_all(responses[column]).astype(np.float64)[indices]


def _make_blocks(batches: Batches) -> Batches:
    block_counter = count()
    for batch in batches:
        for split in DataSplit:
            split_rows = batch.filter(pc.equal(batch["part"], split.value))
            for row_slice in text_batch_slices(split_rows["text"], BLOCK_BYTES):
                block = Block.of_texts(split_rows["text"][row_slice])
                yield pa.record_batch(
                    {
                        "turn": pa.array([next(block_counter)], pa.int32()),
                        "part": pa.array([split.value], pa.int32()),
                        "n_tokens": [len(block.tokens)],
                        "doc_ids": pa.array(
                            [split_rows["doc_id"][row_slice]], pa.list_(pa.int64())
                        ),
                        **{
                            name: [pack(values)]
                            for name, values in block._asdict().items()
                        },
                    }
                )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _build_requests(
    sender_id: int,
    split: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    shards: range,
    n_shards: int,
) -> pa.RecordBatch:
    """Partition sorted n-grams and counts into one delta-encoded request per non-empty shard."""
    lower_bounds = np.array([2**64 * shard // n_shards for shard in shards], np.uint64)
    offsets = np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams))
    non_empty = np.flatnonzero(np.diff(offsets))
    spans = [slice(offsets[index], offsets[index + 1]) for index in non_empty]
    return pa.record_batch(
        {
            "shard": shards.start + non_empty,
            "block": np.full(len(spans), sender_id, np.int32),
            "part": np.full(len(spans), split),
            "first": ngrams[offsets[non_empty]].view(np.int64),
            "gaps": [pack(np.diff(ngrams[span])) for span in spans],
            "counts": [pack(counts[span]) for span in spans],
        }
    )


class _RequestPool:
    """A merged set of requests. `ngrams` holds the requested n-grams, deduplicated and sorted."""

    def __init__(self, questions: pa.Table) -> None:
        first_hashes = questions["first"].to_numpy().view(np.uint64)
        deltas = map(unpack, questions["gaps"].to_pylist())
        requested = [
            np.append(*pair).cumsum() for pair in zip(first_hashes, deltas, strict=True)
        ]
        self.ngrams, self._places = np.unique(
            np.concatenate(requested), return_inverse=True
        )
        self._sizes = [len(ngrams) for ngrams in requested]
        self._askers = questions.select(["block", "shard"])
        self._parts = questions["part"].to_numpy()
        self._counts = _unpack_all(questions["counts"])

    def totals(self, *splits: int) -> np.ndarray:
        """Sum each n-gram's counts over the requests from the given splits."""
        mask = np.repeat(np.isin(self._parts, splits), self._sizes)
        return np.bincount(self._places, self._counts * mask)

    def answers(
        self, train_counts: np.ndarray, kept_counts: np.ndarray | None
    ) -> pa.Table:
        """Build one response per request. Only the `DELETED` split needs `kept_counts`."""
        request_indices = np.split(self._places, lengths_to_offsets(self._sizes)[1:-1])
        packed_kept = [
            pack(kept_counts[idx]) if split == DataSplit.DELETED else None
            for idx, split in zip(request_indices, self._parts, strict=True)
        ]
        responses = self._askers.append_column(
            "trained", [[pack(train_counts[idx]) for idx in request_indices]]
        )
        return responses.append_column("kept", pa.array(packed_kept, pa.binary()))


def _request_counts(batches: Batches, order: int, n_shards: int) -> Batches:
    for row in _iter_rows(batches):
        ngrams, counts = np.unique(Block.of_row(row).ngrams(order), return_counts=True)
        yield _build_requests(
            row["block"], row["part"], ngrams, counts, range(n_shards), n_shards
        )


def _forward_requests(relays: GroupedData, fan_out: int, n_shards: int) -> DataFrame:
    """Forward each relay's merged requests to its children among the next level's `n_shards`."""

    def forward(questions: pa.Table) -> pa.Table:
        shard, relay, split = (
            questions[name][0].as_py() for name in ("shard", "relay", "part")
        )
        pool = _RequestPool(questions)
        children = range(shard * fan_out, (shard + 1) * fan_out)
        return pa.table(
            _build_requests(
                relay, split, pool.ngrams, pool.totals(split), children, n_shards
            )
        )

    return relays.applyInArrow(forward, _REQUEST_SCHEMA)


def _answer_requests(questions: pa.Table) -> pa.Table:
    """Return one shard's training and `KEPT` totals, and its distinct training n-gram count."""
    pool = _RequestPool(questions)
    train_counts = pool.totals(DataSplit.KEPT, DataSplit.DELETED)
    responses = pool.answers(train_counts, pool.totals(DataSplit.KEPT))
    return responses.append_column(
        "shard_size", [np.full(len(responses), np.count_nonzero(train_counts))]
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the responses a relay received back to the original requests it merged."""
    answers = answers.sort_by("shard")
    kept_counts = None if answers["kept"].null_count else _unpack_all(answers["kept"])
    return _RequestPool(questions).answers(_unpack_all(answers["trained"]), kept_counts)


def store_blocks(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize `doc_id`, `text` and `part` rows as numbered blocks, each from a single split."""
    schema = (
        "turn int, part int, n_tokens long, doc_ids array<long>, "
        "lengths binary, vocabulary binary, tokens binary"
    )
    blocks = map_batches(texts, _make_blocks, schema).withColumn(
        "task", spark_partition_id()
    )
    stored = workspace.materialize(blocks, **_PACKED_WRITE_OPTIONS)
    n_partitions = (stored.agg(F.max("task")).first()[0] or 0) + 1
    return stored.withColumn("block", col("turn") * n_partitions + col("task")).drop(
        "turn", "task"
    )


def cogroup_with_responses(blocks: DataFrame, answers: DataFrame) -> PandasCogroupedOps:
    """Cogroup blocks with their responses. Blocks are few and large, so partition round-robin."""
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    left, right = (
        df.repartitionById(n_partitions, "block") for df in (blocks, answers)
    )
    return left.groupBy("block").cogroup(right.groupBy("block"))


def _count_order(
    blocks: DataFrame, order: int, routing: Routing, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the responses for one n-gram order and the distinct training n-grams per shard."""
    fan_out, levels = routing
    materialize = partial(workspace.materialize, **_PACKED_WRITE_OPTIONS)
    make_requests = partial(_request_counts, order=order, n_shards=fan_out)
    requests = map_batches(blocks.drop("doc_ids"), make_requests, _REQUEST_SCHEMA)
    relay_stack = []
    for level in range(1, levels):
        # Use one salt per shard in the range, so a relay handles no more data than a shard does.
        salt = pmod(xxhash64("block"), lit(fan_out ** (levels - level)))
        relay = (salt * len(DataSplit) + col("part")).cast("int")
        relays = materialize(requests.withColumn("relay", relay)).groupBy(
            "shard", "relay"
        )
        requests = _forward_requests(relays, fan_out, fan_out ** (level + 1))
        relay_stack.append(relays)

    totals = materialize(
        requests.groupBy("shard").applyInArrow(
            _answer_requests, f"{_RESPONSE_SCHEMA}, shard_size long"
        )
    )
    responses = totals.drop("shard_size")
    for relays in reversed(relay_stack):
        with_range = responses.withColumn("range", expr(f"shard div {fan_out}"))
        cogrouped = relays.cogroup(with_range.groupBy("range", "block"))
        responses = materialize(
            cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
        )
    return responses.withColumn("order", lit(order)), totals.select(
        "shard", "shard_size"
    )


def count_ngrams(
    blocks: DataFrame, max_order: int, n_tokens: int, workspace: Workspace
) -> NgramCounts:
    """Count n-grams of up to `max_order` tokens in blocks containing `n_tokens` in total.

    Orders are counted sequentially, so only one order's shuffle files are on disk at a time.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    routing = Routing.to_reach(max(math.ceil(n_tokens / SHARD_TOKENS), cores))
    results = [
        _count_order(blocks, n, routing, workspace) for n in range(1, max_order + 1)
    ]
    responses, shard_sizes = zip(*results, strict=True)
    n_words = shard_sizes[0].distinct().agg(F.sum("shard_size")).first()[0] or 0
    return NgramCounts(reduce(DataFrame.unionByName, responses), n_words)
