"""Best-fit packing of documents into training sequences, planned from a length histogram.

Only documents longer than a sequence are split (Ding et al., 2024). Chunks of equal length are
interchangeable, so best-fit decreasing needs only the count per length (Krell et al., 2021), and
planning time is independent of corpus size. Each chunk is then assigned to its planned slot with
an equi-join on its length and its rank among the chunks of that length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from cardsieve.llm.text import text_batch_slices, sanitise_text
from cardsieve.llm.tokens import TOKEN_ID_DTYPE, Encoder
from cardsieve.llm.workers import Batches, map_batches
from cardsieve.operators.keyed import broadcast_or_shuffle_join
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.workspace import Workspace

SEQUENCE_TOKENS = 4096
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 8


class Slots(NamedTuple):
    """Slots for `per_sequence` chunks of one `length` in each sequence of a consecutive range."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int

    def stripes(self, width: int) -> range:
        """Return the stripes (buckets of `width` ranks) that overlap these slots' rank range."""
        last_rank = self.first_rank + self.sequences * self.per_sequence - 1
        return range(self.first_rank // width, last_rank // width + 1)


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(doc_lengths[doc_indices] - chunk_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and start a new chunk every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids` (little-endian
    uint32). A null or empty text yields only `eos_id`. Duplicate rows yield duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Broadcast the encoder so that each worker reuses it, and its word cache, across tasks.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _chunk_token_ids(
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    batch["doc_id"][row_slice],
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(texts, chunk_batches, schema)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan a best-fit decreasing packing of `histogram[length]` chunks of each length.

    Sequences with the same layout so far form a run, and each step fills as many sequences of the
    best-fitting run as possible. Each length adds at most three runs, regardless of chunk count.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    plan, runs, n_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(runs, (length,))
            is_new = best_fit == len(runs)
            free_space, first_seq, available = (
                (capacity, n_sequences, remaining) if is_new else runs.pop(best_fit)
            )
            per_sequence = min(free_space // length, remaining)
            filled = min(available, remaining // per_sequence)
            plan.append(
                Slots(
                    length, rank, first_seq, filled, per_sequence, capacity - free_space
                )
            )
            insort(runs, (free_space - per_sequence * length, first_seq, filled))
            if is_new:
                n_sequences += filled
            elif filled < available:
                insort(runs, (free_space, first_seq + filled, available - filled))
            rank += filled * per_sequence
    return plan


def stripe_widths(
    histogram: Mapping[int, int], plan: Sequence[Slots]
) -> dict[int, int]:
    """Return a stripe width per length, such that no length has more stripes than `plan` entries.

    A frequent short length can fill gaps in thousands of runs. Adding the stripe to the join key
    matches each chunk with two of those entries on average, instead of all of them.
    """
    entry_counts = Counter(slots.length for slots in plan)
    return {
        length: -(-histogram[length] // count) for length, count in entry_counts.items()
    }


def _create_integer_df(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))


def _with_slots(
    ranked: DataFrame, histogram: Mapping[int, int], plan: list[Slots]
) -> DataFrame:
    """Join each chunk to the `Slots` entry that covers its `length` and `rank`."""
    spark = ranked.sparkSession
    width_by_length = stripe_widths(histogram, plan)
    entries = [
        (stripe, *entry)
        for entry in plan
        for stripe in entry.stripes(width_by_length[entry.length])
    ]
    widths = _create_integer_df(spark, list(width_by_length.items()), "length", "width")
    slots = _create_integer_df(spark, entries, "stripe", *Slots._fields)
    with_width = broadcast_or_shuffle_join(
        ranked, widths, ["length"], "inner", len(width_by_length)
    )
    with_stripe = with_width.withColumn("stripe", expr("rank div width"))
    candidates = broadcast_or_shuffle_join(
        with_stripe, slots, ["length", "stripe"], "inner", len(entries)
    )
    return candidates.filter(
        "rank >= first_rank AND rank < first_rank + sequences * per_sequence"
    )


def salt_counts(histogram: Mapping[int, int], n_tasks: int) -> dict[int, int]:
    """Return the number of salts per length. The total does not grow with the corpus."""
    n_salts = SALTS_PER_TASK * n_tasks
    n_chunks = sum(histogram.values())
    return {
        length: -(-count * n_salts // n_chunks) for length, count in histogram.items()
    }


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, salting frequent lengths to avoid skew."""
    spark = chunks.sparkSession
    salts_by_length = salt_counts(histogram, get_shuffle_partitions(spark))
    salt_lookup = _create_integer_df(
        spark, list(salts_by_length.items()), "length", "lanes"
    )
    salted = broadcast_or_shuffle_join(
        chunks, salt_lookup, ["length"], "inner", len(salts_by_length)
    ).withColumn("lane", pmod(xxhash64("row"), "lanes"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("before"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "lane").orderBy("row"))
    ranked = salted.withColumn("in_lane", local_rank - 1)
    joined = broadcast_or_shuffle_join(
        ranked, salt_offsets, ["length", "lane"], "inner", sum(salts_by_length.values())
    )
    return joined.withColumn("rank", col("before") + col("in_lane"))


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length, including
    duplicate rows, are assigned to that length's slots based on their input position. Raises
    ValueError if a length is null, not positive or greater than `capacity`.
    """
    stored = Workspace(chunks.sparkSession, "packing").materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("content"),
            "length",
            monotonically_increasing_id().alias("row"),
        )
    )
    # Group out-of-range lengths under null, so at most capacity + 1 rows are collected.
    length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(stored.groupBy(length).count().collect())
    plan = plan_slots(histogram, capacity)
    ranked = _rank_within_length(stored, histogram)
    return _with_slots(ranked, histogram, plan).selectExpr(
        "content.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per `sequence_id` with `token_ids`, `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
