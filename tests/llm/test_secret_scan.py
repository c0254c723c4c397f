"""Secret scanning tests. All credentials in this file are fake and grant no access."""

import hashlib
import re
from operator import itemgetter
from random import Random

from cardsieve.llm.queries import secret_spans
from cardsieve.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def make_fake_secret(seed: int, length: int = 30) -> str:
    return "".join(Random(seed).choices("GHJKLMNPQRSTghjkmnpqrst23456789", k=length))


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "A1" * 4,
        "0f" * 6,
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_000)]
    texts = [
        *fuzz_texts,
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} passwd={make_fake_secret(0)}",
        "token: token = abcdefgh",
    ]
    texts += [row["text"] for row in read_sample_table(sample_dir, "documents")]
    docs = documents(spark, texts, source=[None] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    for row, text in zip(
        collect_sorted_rows(secret_spans(spark, tmp_path)), texts, strict=True
    ):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["spans"] == serialized
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_PATTERNS
        )


def test_assignment_span_includes_keyword_but_digest_uses_only_value(spark):
    value = "0123456789abcdef" * 2
    texts = [f'😀 Token = "{value}"', f"passwd:{value}", "password=short"]
    docs = documents(spark, texts, user=["ann", "bo", "cy"])
    get_fields = itemgetter("kind", "start", "end", "digest", "owners")
    digest = hashlib.sha256(value.encode()).digest()
    rows = collect_sorted_rows(scan_secrets(docs, "user", "doc_id"))
    assert [list(map(get_fields, row["secrets"])) for row in rows] == [
        [("assign", 2, 43, digest, 2), ("hex", 11, 43, digest, 2)],
        [("assign", 0, 39, digest, 2), ("hex", 7, 39, digest, 2)],
        [],
    ]


def test_owner_count_separates_examples_from_live_credentials(spark):
    shared_text = f"token={make_fake_secret(1)} ghp_{make_fake_secret(2)}"
    single_owner_text = f"token={make_fake_secret(3)} ghp_{make_fake_secret(4)}"
    mixed_text = f"Bearer {make_fake_secret(5)} db://me:{make_fake_secret(6)}@host PRIVATE KEY-----\n{make_fake_secret(7, 70)}\n-"
    mixed_text += f" {make_fake_secret(8, 60)} {'unremarkable' * 4}"
    input_rows = [
        *((owner, "docs", shared_text) for owner in ("ann", "bo", None, None)),
        *(
            ("ann", repository, single_owner_text)
            for repository in ("app", "app", "site", "tools", None)
        ),
        ("bo", "app", "password=changeme secret=aaaaaaaa ghp_" + "x" * 30),
        ("bo", "app", mixed_text),
        ("bo", "app", None),
    ]
    owners, repositories, texts = zip(*input_rows, strict=True)
    ids = [0, 0, 0, 0, 1, 1, 1, 1, 1, 2, 3, None]
    docs = with_clashing_columns(
        documents(spark, texts, ids, user=owners, project=repositories)
    )
    rows = collect_sorted_rows(scan_secrets(docs, "user", "project"))
    get_fields = itemgetter("kind", "owners", "repositories", "verdict")
    assert [list(map(get_fields, row["secrets"])) for row in rows] == [
        *[[("assign", 3, 3, "example")]] * 4,
        *[[("assign", 1, 4, "live"), ("vendor", 1, 4, "live")]] * 5,
        [("assign", 1, 1, "placeholder")] * 2,
        [(kind, 1, 1, "live") for kind in ("bearer", "login", "pem", "random")],
        [],
    ]
    values = [
        mixed_text[secret["start"] : secret["end"]] for secret in rows[-2]["secrets"]
    ]
    assert values == [
        make_fake_secret(5),
        make_fake_secret(6),
        make_fake_secret(7, 70),
        make_fake_secret(8, 60),
    ]
