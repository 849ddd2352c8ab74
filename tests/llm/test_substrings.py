from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.llm.fm_index import FMIndex, WaveletTree
from monthcast.llm.queries import repeated_passages
from monthcast.llm.queries_sql import REPEATED_PASSAGES
from monthcast.llm.ragged import lengths_to_offsets
from monthcast.llm.segments import shared_segments
from monthcast.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpora import documents, generate_random_text, make_rows_with_edge_cases
from tests.sql_comparison import assert_matches_sql


def brute_force_deduplicate(rows, window):
    doc_words = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), frozenset(
            removed_positions
        ), remaining_words


def found(df, **kwargs):
    for doc_id, n_words, n_removed, spans, remaining_text in find_repeats(
        df, **kwargs
    ).collect():
        removed_positions = frozenset(i for span in spans for i in range(*span))
        yield doc_id, n_words, n_removed, removed_positions, tuple(
            (remaining_text or "").encode().split()
        )


@given(st.lists(st.integers(0, 9), min_size=1, max_size=150))
def test_wavelet_tree_ranks(symbols):
    queries = [
        (symbol, position)
        for symbol in set(symbols)
        for position in range(len(symbols) + 1)
    ]
    query_symbols, positions = np.array(queries).T
    ranks = WaveletTree(np.array(symbols)).rank(query_symbols, positions[None])
    assert ranks[0].tolist() == [
        symbols[:position].count(symbol) for symbol, position in queries
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=25), st.integers(1, 3)
        ),
        min_size=1,
    )
)
def test_matching_statistics(patterns):
    sequences, min_counts = zip(*patterns, strict=True)
    counts = Counter(
        tuple(seq[a:b])
        for seq in sequences
        for b in range(len(seq) + 1)
        for a in range(b)
    )
    expected = [
        sum(counts[tuple(seq[a:b])] >= min_count for b in range(a + 1, len(seq) + 1))
        for seq, min_count in patterns
        for a in range(len(seq))
    ]
    words = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    assert (
        FMIndex(words, offsets)
        .matching_statistics(words, offsets, np.array(min_counts))
        .tolist()
        == expected
    )


def test_only_repeats_of_at_least_35_words_are_removed(spark):
    at_threshold = generate_random_text(1, 35)
    below_threshold = generate_random_text(2, 34)
    repeated_in_doc = generate_random_text(3, 40)
    texts = [
        generate_random_text(4, 80),
        f"{at_threshold} a {below_threshold} b",
        f"c {below_threshold} d {generate_random_text(5, 40_000)} {at_threshold.replace(' ', chr(10))}",
        at_threshold.upper(),
        f"{repeated_in_doc} e {repeated_in_doc}",
        "same " * 36,
        "alone " * 35,
        "tick tock " * 200,
    ]
    rows = make_rows_with_edge_cases(texts)
    assert Counter(found(documents(spark, rows))) == Counter(
        brute_force_deduplicate(rows, 35)
    )


@pytest.mark.parametrize(
    "window, shard_words", [(1, 400_000), (7, 1500), (13, 400_000)]
)
def test_dense_repeats_match_brute_force(spark, window, shard_words):
    rows = make_rows_with_edge_cases(
        [generate_random_text(seed, 120, vocabulary=2 + seed % 3) for seed in range(30)]
    )
    repeats = found(documents(spark, rows), window=window, shard_words=shard_words)
    assert Counter(repeats) == Counter(brute_force_deduplicate(rows, window))


def test_boilerplate_does_not_skew_anchors(spark):
    rows = [
        (
            seed,
            f"{generate_random_text(seed, 40, 50)} {generate_random_text(1000, 34)} {generate_random_text(-seed, 40, 50)}",
        )
        for seed in range(1, 200)
    ]
    anchor_counts_df = (
        shared_segments(documents(spark, rows), 35, crowd=20).groupBy("anchor").count()
    )
    assert anchor_counts_df.agg(F.max("count")).first()[0] <= 20
    assert Counter(found(documents(spark, rows), shard_words=1400)) == Counter(
        brute_force_deduplicate(rows, 35)
    )


def test_remove_repeats_preserves_other_text_and_columns(spark):
    rows = [
        (1, " Keep\tthis:\nx y z\nand  this. "),
        (2, "x y z\nend"),
        (3, "x y\tz"),
        (4, " clean \n"),
        (5, None),
    ]
    df = documents(spark, rows).withColumn("n_chars", F.lit(-1))
    cleaned_df = remove_repeats(df, window=3, recomputed={"n_chars": F.length})
    assert cleaned_df.dtypes == df.dtypes
    assert sorted(
        cleaned_df.select("doc_id", "text", "n_chars", "repeats").collect()
    ) == [
        (1, " Keep\tthis:\nand  this. ", 23, "repeats"),
        (2, "end", 3, "repeats"),
        (3, "", 0, "repeats"),
        (4, " clean \n", -1, "repeats"),
        (5, None, -1, "repeats"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert assert_matches_sql(
        repeated_passages(spark, data_dir), REPEATED_PASSAGES, data_dir
    )
