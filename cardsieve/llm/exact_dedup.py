"""Exact deduplication by sorting on content.

Spark range-partitions the normalised bytes on sampled boundaries, and its external sort makes equal
texts adjacent. Each text is then compared in full with its neighbour, so hash collisions cannot
cause false matches.

The partition key consists of a content prefix, a hash and the id. This keeps boundaries small
regardless of text length and spreads very large duplicate groups across partitions. The runs at
both ends of each partition are compared again, also in full, to merge such groups.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from cardsieve.llm.leaders import (
    KeepStrategy,
    select_representatives,
    document_key,
    filter_to_representatives,
)
from cardsieve.llm.text import ascii_lower
from cardsieve.llm.workers import Batches, map_batches
from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.sources.workspace import Workspace

SPLITTER_BYTES = 32

Normaliser = Callable[[Column], Column]


def _assign_run_ids(batches: Batches) -> Batches:
    """Assign each sorted row a `run` id: the first `row` in its run of equal texts.

    Sets `content` to null, except in one extra row emitted per run that may continue in another
    partition. These boundary runs share their hash with the partition's first or last row.
    """
    previous_content, run_id, first_hash, boundary_runs = None, -1, None, []
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate(
            [[content[0].as_py() != previous_content], differs]
        )
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["row"].to_numpy(), run_id)
        )
        with_run_ids = batch.drop_columns("content").append_column(
            "run", pa.array(run_ids)
        )
        yield with_run_ids.append_column("content", pa.nulls(len(batch), content.type))

        previous_content = content[-1].as_py()
        run_id = run_ids[-1]
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = [first_hash, hashes[-1]]
        new_runs = with_run_ids.append_column("content", content).filter(
            is_run_start & np.isin(hashes, boundary_hashes)
        )
        earlier_runs = (
            runs.filter(np.isin(runs["hash"].to_numpy(), boundary_hashes))
            for runs in boundary_runs
        )
        boundary_runs = list(filter(len, [*earlier_runs, new_runs]))
    yield from boundary_runs


def _sorted_runs(contents: DataFrame) -> DataFrame:
    """Range-partition and sort rows by `content`, then assign an id to each run of equal values."""
    keys = {
        "head": substring("content", 1, SPLITTER_BYTES),
        "hash": xxhash64("content"),
    }
    sorted_rows = (
        contents.withColumns(keys)
        .repartitionByRange(*keys, "identity")
        .sortWithinPartitions(*keys, "content")
        .drop("head")
        .withColumn("row", monotonically_increasing_id())
    )
    schema = f"{sorted_rows.drop('content').schema.toDDL()}, run long, content binary"
    return map_batches(sorted_rows, _assign_run_ids, schema)


def exact_duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Group documents whose texts are equal after `normalise` (ASCII lower-casing by default).

    Returns one row per input row: `doc_id`, `identity`, `content_sha256` (of the normalised text,
    for matching across corpora), `keep_id`, `group_size` and `kept`. Each group keeps exactly one
    row with the smallest or largest id, even if that row is repeated. Null and empty texts are
    treated as duplicates of each other.
    """
    workspace = Workspace(docs.sparkSession, "exact-copies")
    normalised = coalesce(normalise(coalesce("text", lit(""))), lit(""))
    contents = docs.select(document_key(), normalised.cast("binary").alias("content"))
    runs = workspace.materialize(
        _sorted_runs(contents.withColumn("content_sha256", unhex(sha2("content", 256))))
    )

    boundary_runs = runs.filter(col("content").isNotNull()).select("content", "run")
    first_runs = boundary_runs.groupBy("content").agg(F.min("run").alias("first_run"))
    run_mapping = workspace.materialize(
        lookup_join(boundary_runs, first_runs, ["content"]).drop("content")
    )
    rows = runs.filter(col("content").isNull())
    members = broadcast_or_shuffle_join(
        rows, run_mapping, ["run"], "left", run_mapping.count()
    ).select(
        "identity", "content_sha256", "row", coalesce("first_run", "run").alias("group")
    )
    return select_representatives(members, keep)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row per group from `exact_duplicate_groups`."""
    return filter_to_representatives(
        docs, exact_duplicate_groups(docs, keep, normalise)
    )
