"""Sequence packing: parity with the tokenizer and best-fit decreasing, and a lossless round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm.packing import (
    SALTS_PER_TASK,
    assemble_sequences,
    chunk_documents,
    salt_counts,
    pack_chunks,
    plan_slots,
    stripe_widths,
)
from cardsieve.llm.queries import packed_pieces
from cardsieve.llm.recipe import TOKENIZER_FILE
from cardsieve.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_clashing_columns,
)


def reference_token_ids(
    texts: list[str | None], name: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in seq_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def get_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the sorted sequence lengths, asserting that there are no gaps or overlaps."""
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    chunks = [
        {
            "length": slots.length,
            "sequence_id": slots.first_sequence + n // slots.per_sequence,
            "offset": slots.first_offset + n % slots.per_sequence * slots.length,
        }
        for slots in plan_slots(Counter(lengths), 16)
        for n in range(slots.sequences * slots.per_sequence)
    ]
    assert sorted(chunk["length"] for chunk in chunks) == sorted(lengths)
    assert get_sequence_lengths(chunks) == reference_best_fit(lengths, 16)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    counts = np.random.default_rng(0).integers(10**8, 10**10, 4096).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 4096)) < 10 * 4096


@pytest.mark.parametrize("length", [None, 0, 17])
def test_plan_slots_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        plan_slots({length: 1}, 16)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("cardsieve.llm.tokens.MEMO_BYTES", 20_000)
    encoder = Encoder(tokenizer_path(name))
    rng = np.random.default_rng(0)
    fragments = [
        *"aZ1.' \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\u0301Σİß😀",
        "'s",
        "<|endoftext|>",
    ]
    fuzz_texts = ["".join(rng.choice(fragments, 30)) for _ in range(500)]
    for texts in ([""], ["\xa0"], fuzz_texts, fuzz_texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_documents_round_trip_through_packed_sequences(spark, no_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(0, 9_000),
        "a " * 63,
        "a " * 64,
        *["the same"] * 90,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    packed_df = pack_chunks(
        chunk_documents(docs, tokenizer_path(TOKENIZER_FILE), 1, 64), 64
    )
    chunks = collect_sorted_rows(packed_df, "doc_id", "piece")
    sequences = collect_sorted_rows(assemble_sequences(packed_df), "sequence_id")
    restored = [[] for _ in texts]
    for chunk in chunks:
        assert chunk["start"] == 64 * chunk["piece"] == len(restored[chunk["doc_id"]])
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["token_ids"], "<u4")
        restored[chunk["doc_id"]] += ids[chunk["offset"] :][: chunk["length"]].tolist()
    assert restored == [[*ids, 1] for ids in reference_token_ids(texts)]
    assert get_sequence_lengths(chunks) == reference_best_fit(
        [chunk["length"] for chunk in chunks], 64
    )


def test_duplicate_rows_and_null_ids_each_get_a_slot(spark):
    docs = documents(spark, ["a b"] * 5, [1, 1, 1, None, None])
    chunks_df = chunk_documents(docs, tokenizer_path(TOKENIZER_FILE), 1, 7)
    clashing_df = chunks_df.selectExpr(
        "*", "'old' AS offset", "'mine' AS rank", "'mine' AS row"
    )
    chunks = collect_sorted_rows(pack_chunks(clashing_df, 7))
    assert get_sequence_lengths(chunks) == [3, 6, 6]
    assert {(chunk["rank"], chunk["row"]) for chunk in chunks} == {("mine", "mine")}


def test_sample_checksums_and_sequences_match_reference(spark, sample_dir):
    docs = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            doc["doc_id"],
            start,
            zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4")),
        )
        for doc, ids in zip(
            docs, reference_token_ids([doc["text"] for doc in docs]), strict=True
        )
        for start in range(0, len(ids) + 1, 4096)
    ]
    actual = collect_sorted_rows(packed_pieces(spark, sample_dir), "doc_id", "piece")
    assert [
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in actual
    ] == expected
    assert get_sequence_lengths(actual) == reference_best_fit(
        [row["length"] for row in actual], 4096
    )


def test_slot_join_fanout_is_bounded_for_skewed_length(spark):
    lengths = [*range(257, 512), *[3] * 5_000]
    histogram = Counter(lengths)
    plan = plan_slots(histogram, 512)
    width = stripe_widths(histogram, plan)[3]
    entries = [slots for slots in plan if slots.length == 3]
    assert len(entries) > 100
    assert (
        sum(width * len(slots.stripes(width)) for slots in entries) < 2.1 * histogram[3]
    )

    packed_df = pack_chunks(spark.createDataFrame(pa.table({"length": lengths})), 512)
    assert get_sequence_lengths(
        collect_sorted_rows(packed_df, "length")
    ) == reference_best_fit(lengths, 512)


def test_only_skewed_lengths_are_salted():
    histogram = dict.fromkeys(range(1, 4096), 10**6) | {4096: 2 * 10**9}
    n_salts = salt_counts(histogram, n_tasks=500)
    assert n_salts[1] == 1
    assert histogram[4096] / n_salts[4096] < sum(histogram.values()) / 500
    assert sum(n_salts.values()) <= len(histogram) + 500 * SALTS_PER_TASK
