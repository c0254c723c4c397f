"""Select one representative document per duplicate group and drop the rest."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    min_by,
    struct,
    xxhash64,
)

from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.sources.workspace import Workspace

KeepStrategy = Literal["smallest", "largest"]


def document_key() -> Column:
    """Return a composite key of document id and text hash, since ids may not be unique."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("identity")


def select_representatives(members: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to rows with a `group`, `identity` and unique `row`.

    Exactly one row per group is kept. A null id is selected only if all ids in the group are null.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = col("identity.doc_id")
    sort_key = struct(
        doc_id.isNull(),
        doc_id if keep == "smallest" else bitwise_not(doc_id),
        "identity",
        "row",
    )
    groups = members.groupBy("group").agg(
        F.min(sort_key).alias("leader"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group"]).select(
        doc_id,
        *members.drop("group", "row").columns,
        col("leader.identity.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("leader.row")).alias("kept"),
    )


def filter_to_representatives(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows of `docs` kept by `select_representatives`, with all their columns.

    Only keys with a dropped row are joined. If they are few enough to broadcast, the join shuffles
    no text.
    """
    affected_keys = Workspace(docs.sparkSession, "leaders").materialize(
        selection.groupBy("identity")
        .agg(F.max("kept").alias("keeps_one"), F.min("kept").alias("keeps_all"))
        .filter(~col("keeps_all"))
    )
    n_affected, n_repeated = affected_keys.agg(
        count("*"), count_if("keeps_one")
    ).first()
    rows = docs.select(document_key(), struct("*").alias("document"))
    deduplicated = broadcast_or_shuffle_join(
        rows, affected_keys.select("identity"), ["identity"], "left_anti", n_affected
    )
    if n_repeated:
        repeated_keys = affected_keys.filter("keeps_one").select("identity")
        repeated_rows = broadcast_or_shuffle_join(
            rows, repeated_keys, ["identity"], "left_semi", n_repeated
        )
        representative = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("identity").agg(representative)
        )
    return deduplicated.select("document.*")
