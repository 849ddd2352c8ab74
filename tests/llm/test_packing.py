import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthcast.llm.configurations import plan_configurations
from monthcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from monthcast.llm.queries import BYTE_TOKENIZER_FILE, packed_pieces
from tests.llm.corpora import documents, generate_random_text, make_rows_with_edge_cases


def count_placements(plan):
    counts = Counter()
    for lengths, num_sequences in plan.items():
        counts.update(
            {
                length: copies * num_sequences
                for length, copies in Counter(lengths).items()
            }
        )
    return counts


def compute_expected_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequence_tokens(rows, capacity):
    """Return the token count per sequence, asserting that its chunks are contiguous and fit within ``capacity``."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda chunk: chunk.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return token_counts


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_places_each_chunk_exactly_once(demand):
    plan = plan_configurations(demand, 40)
    assert count_placements(plan) == demand
    assert all(sum(lengths) <= 40 for lengths in plan)


def test_plan_outperforms_first_fit_decreasing():
    # First-fit decreasing pairs 51 with 27 and needs 11/9 of the optimal number of sequences.
    assert (
        plan_configurations({51: 600, 27: 600, 26: 600, 23: 1200}, 100).total() <= 950
    )


def test_plan_has_negligible_padding_for_billions_of_chunks():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 200_000).astype(int) % 1024 + 1
    )
    demand = {
        length: 50_000 * count for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_configurations(demand, 1024)
    assert count_placements(plan) == demand
    assert plan.total() * 1024 < 1.001 * sum(
        length * count for length, count in demand.items()
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_configurations({9: 1}, 8)


def test_chunks_are_recoverable_from_packed_sequences(spark, files, libraries):
    texts = [generate_random_text(seed, seed) for seed in range(60)] + [
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_random_text(1, 9000),
    ]
    rows = make_rows_with_edge_cases(texts + ["hot"] * 99)
    chunks = split_into_pieces(
        documents(spark, rows), files[BYTE_TOKENIZER_FILE], capacity=64, end_id=2
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'mine' AS salt", "'old' AS offset"), capacity=64
    )
    actual = packed.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        compute_expected_chunks(rows, libraries[BYTE_TOKENIZER_FILE], 64)
    )
    assert {row.salt for row in actual} == {"mine"}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_and_count_sequence_tokens(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_empty_input(spark, files):
    chunks = split_into_pieces(
        documents(spark, []), files[BYTE_TOKENIZER_FILE], capacity=8, end_id=2
    )
    assert pack_pieces(chunks, capacity=8).collect() == []


def test_query_packs_sequences_to_near_capacity(spark, data_root, libraries):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = packed_pieces(spark, f"{data_root}/sf0.01").collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(rows, libraries[BYTE_TOKENIZER_FILE], 1024)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    token_counts = validate_and_count_sequence_tokens(actual, 1024)
    assert sum(token_counts.values()) > 0.997 * 1024 * len(token_counts)
