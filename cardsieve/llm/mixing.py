"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. A source whose allocation would need more than
`max_epochs` passes is capped, and the excess is redistributed until no allocation exceeds its cap.
Each document is then repeated once per full epoch of its source. For the final, fractional epoch,
documents are sampled in a seeded order up to the cutoff closest to the target, so a source misses
its target by at most half a document.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cardsieve.llm.text import word_count
from cardsieve.operators.keyed import broadcast_or_shuffle_join
from cardsieve.sources.workspace import Workspace

# Sampling keys are split into 2 ** SLICE_BITS slices, so only one slice per source needs sorting.
SLICE_BITS = 12


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash that orders documents for sampling, independent of partitioning."""
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan from `plan_mixture`, with one row for each of `n_sources` sources."""

    sources: DataFrame
    n_sources: int
    seed: int

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            _source_key(), _sampling_key(self.seed), struct("*").alias("document")
        )
        extra_copy = coalesce(col("draw") <= col("last_draw"), lit(False)).cast("long")
        joined = broadcast_or_shuffle_join(
            rows, self.sources, ["key"], "left", self.n_sources
        )
        return joined.withColumn("copies", coalesce(col("epochs") + extra_copy, lit(0)))

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add the per-source `source_size` and `target` and the per-document `copies` columns."""
        added_columns = ["source_size", "target", "copies"]
        rows = self._with_copies(docs)
        rows = rows.withColumn("document", col("document").dropFields(*added_columns))
        return rows.select("document.*", *added_columns)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` emitted unchanged `copies` times."""
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(docs).select("document", repeats).select("document.*")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Return each source's target word count, proportional to its weight up to its cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap < weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, weight * level)
        level = next_level


def _sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame, n_sources: int
) -> DataFrame:
    """Return the `draw` cutoff per source that brings its sampled words closest to `missing`."""

    def with_preceding_word_count(df: DataFrame, order_by: str) -> DataFrame:
        running_total = F.sum("words").over(Window.partitionBy("key").orderBy(order_by))
        return df.withColumn("before", running_total - col("words"))

    total_words = F.sum("size").alias("words")
    sliced_docs = doc_sizes.withColumn("slice", shiftright("draw", 64 - SLICE_BITS))
    slice_totals = with_preceding_word_count(
        sliced_docs.groupBy("key", "slice").agg(total_words), "slice"
    )
    cutoff_slices = (
        broadcast_or_shuffle_join(slice_totals, remainders, ["key"], "inner", n_sources)
        .filter("before < missing AND missing <= before + words")
        .select("key", "slice", (col("missing") - col("before")).alias("missing"))
    )
    candidates = broadcast_or_shuffle_join(
        sliced_docs, cutoff_slices, ["key", "slice"], "inner", n_sources
    )
    candidate_totals = with_preceding_word_count(
        candidates.groupBy("key", "missing", "draw").agg(total_words), "draw"
    )
    is_closer_to_target = col("before") + col("words") / 2 <= col("missing")
    threshold = coalesce(
        F.max(when(is_closer_to_target, col("draw"))), F.min("draw") - 1
    )
    return candidate_totals.groupBy("key").agg(threshold.alias("last_draw"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of `budget_share` times the words in `docs`, using `weights` (`source`, `weight`).

    Null is treated as a regular source. Sources with no words or no positive weight contribute
    nothing, and multiple weights for one source are summed. If the caps total less than the budget,
    the mix is under budget. Documents with no words follow their source's epochs. Rows with the
    same id and text are sampled the same number of times.
    """
    if not (0 <= budget_share < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "budget_share must not be negative, max_epochs positive, and both finite"
        )
    workspace = Workspace(docs.sparkSession, "mixture")
    doc_sizes = workspace.materialize(
        docs.select(_source_key(), _sampling_key(seed), word_count().alias("size"))
    )
    source_weights = weights.select(_source_key(), col("weight").cast("double"))
    sources = workspace.materialize(
        doc_sizes.unionByName(
            source_weights.filter("weight > 0 AND NOT isnan(weight)"),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0)
    )
    n_sources, n_words = sources.agg(count("*"), F.sum("source_size")).first()

    target = _allocate_budget(sources, budget_share * (n_words or 0), max_epochs)
    size = col("source_size")
    epochs = when(size > 0, floor(target / size)).otherwise(0)
    remainders = sources.select("key", (target - epochs * size).alias("missing"))
    plan = sources.select(
        "key", size, target.alias("target"), epochs.alias("epochs")
    ).join(_sampling_thresholds(doc_sizes, remainders, n_sources), "key", "left")
    return Mixture(workspace.materialize(plan), n_sources, seed)
