"""Detect credentials and distinguish live ones from examples by how many owners share them.

Regex patterns find candidates. A key shared by many unrelated owners is assumed to be copied from
documentation, while a key with a single owner is probably real, however many repositories contain
it. Distinct repositories and owners are therefore counted per candidate hash across the corpus.
Only hashes, never raw values, leave the task that read the text.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cardsieve.functions import ColumnOrName
from cardsieve.llm.text import sanitise_text
from cardsieve.llm.workers import arrow_column
from cardsieve.operators.keyed import lookup_join
from cardsieve.sources.workspace import Workspace

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
EXAMPLE_OWNERS = 3
MIN_BITS_PER_CHARACTER = 2.5
# Common placeholder words used in place of real credentials.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|your|xxxx", re.I
)
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)
_CANDIDATE_LIST_TYPE = pa.list_(_CANDIDATE_TYPE)


def _entropy(value: str) -> float:
    """Return the Shannon entropy of `value` in bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential, with length and entropy thresholds.

    The value is the last capture group of `pattern`, or the full match if it has none. Matches are
    leftmost and non-overlapping. The pattern must be valid in both Python and RE2. A `tentative`
    detector's matches are reported only if they are live and not covered by an earlier detector.
    With `whole_match`, the span covers the full match, but only the value is evaluated.
    """

    kind: str
    pattern: str
    min_length: int = 1
    min_bits: float = 0.0
    tentative: bool = False
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield `(start, end, value)` for each candidate, with offsets in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and _entropy(value) >= self.min_bits:
                yield *match.span(0 if self.whole_match else match.re.groups), value


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        whole_match=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[\w-]{20,}",
        tentative=True,
    ),
    Detector("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", tentative=True),
    Detector("login", r"://[^\s/:@]+:([^\s/@]{6,})@", tentative=True),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])",
        tentative=True,
    ),
    Detector("random", "[A-Za-z0-9]{32,}", min_bits=4.2, tentative=True),
)


def is_likely_credential(value: str) -> bool:
    """Return whether a value meets the entropy threshold and contains no placeholder word."""
    return _entropy(
        value
    ) >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)


def _find_candidates(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    """Find each text's candidates, prefiltering with RE2 so the slower `re` scans few texts."""
    candidates = [[] for _ in range(len(texts))]
    for detector_id, detector in enumerate(detectors):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).tolist():
            text = texts[row].as_py()
            covered = np.zeros(len(text), bool)
            for start, _, end, *_ in candidates[row]:
                covered[start:end] = True
            for start, end, value in detector.spans(text):
                if detector.tentative and covered[start:end].all():
                    continue
                digest = hashlib.sha256(value.encode()).digest()
                candidates[row].append(
                    (start, detector_id, end, digest, is_likely_credential(value))
                )
    return pa.array(candidates, _CANDIDATE_LIST_TYPE)


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct `repositories` and `owners` per digest. Each step pre-aggregates."""
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Return one row per document with `doc_id` and `secrets`, sorted by start, then detector.

    Each secret has a `kind`, a `start` and exclusive `end` in code points, its value's `digest`,
    counts of the `repositories` and `owners` containing that value, and a `verdict`. The verdict is
    `example` with at least `min_example_owners` owners, otherwise `live` or `placeholder` according
    to `is_likely_credential`. Null owners count as one owner, and null repositories as one per
    owner. A null or empty text has no secrets. An assignment's span runs from its keyword to the
    end of its value.
    """
    detect = partial(_find_candidates, detectors=tuple(detectors))
    scanned = Workspace(docs.sparkSession, "secrets").materialize(
        docs.select(
            "doc_id",
            owner,
            repository,
            arrow_column(detect, _CANDIDATE_LIST_TYPE, sanitise_text()),
        )
        .toDF("doc_id", "owner", "repository", "candidates")
        .withColumn("row", monotonically_increasing_id())
    )
    candidates = scanned.select("row", "owner", "repository", inline("candidates"))
    verdict = when(col("owners") >= min_example_owners, EXAMPLE).when(
        col("looks_live"), LIVE
    )
    classified = lookup_join(
        candidates, _count_repositories_and_owners(candidates), ["digest"]
    ).withColumns(
        {
            "verdict": verdict.otherwise(PLACEHOLDER),
            "kind": get(lit([detector.kind for detector in detectors]), "detector"),
            "tentative": get(
                lit([detector.tentative for detector in detectors]), "detector"
            ),
        }
    )
    secret = struct(
        "kind", "start", "end", "digest", "repositories", "owners", "verdict"
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )
    reported = (
        classified.filter(~col("tentative") | (col("verdict") == LIVE))
        .groupBy("row")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    joined = scanned.select("row", "doc_id").join(reported, "row", "left")
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))
