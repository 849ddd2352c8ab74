import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from monthcast.llm.bpe import LexiconCodec
from monthcast.llm.merges import BpeEncoder
from monthcast.llm.queries import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    bpe_round_trip,
)
from monthcast.llm.tokenizer import TOKEN_IDS_TYPE, BatchTokenizer, WordCache
from monthcast.llm.transducer import Transducer, compile_transducer
from tests.llm.corpora import documents, generate_random_text, make_rows_with_edge_cases

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE]
)
FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u3000",
        "'s",
        "'",
        "aa",
        "The",
        "é",
        "\u0301",
        "<|endoftext|>",
    ]
)


@given(
    st.dictionaries(st.text("abé", max_size=5), st.lists(st.integers(0, 3))),
    st.lists(st.text("abéc")),
)
def test_transducer_matches_exactly_the_compiled_entries(entries, extra_words):
    words = [*entries, *extra_words]
    found, ids = Transducer(compile_transducer(entries)).look_up(
        pa.array(words, pa.string())
    )
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_suffixes():
    suffixes = {"": [], "ed": [8], "ing": [9]}
    entries = {
        stem + suffix: [stem_id, *ids]
        for stem_id, stem in enumerate(["talk", "walk"])
        for suffix, ids in suffixes.items()
    }
    # One arc each for t, w, a, l, k, e, d, i, n and g, plus terminal arcs after the stem and after a suffix.
    assert Transducer(compile_transducer(entries)).arc_count == 12


@PARAMETRIZE_TOKENIZERS
def test_encode_matches_reference_tokenizer(files, libraries, name):
    tokenizer = files[name].load()
    bpe_encoder = BpeEncoder(tokenizer)

    @settings(max_examples=150)
    @given(
        st.lists(
            st.lists(FRAGMENT_STRATEGY | st.text(max_size=4), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            libraries[name].encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
        assert (
            tokenizer.encode(
                pa.array(texts, pa.string()), bpe_encoder.encode
            ).to_pylist()
            == expected
        )

    assert_matches_reference()


@PARAMETRIZE_TOKENIZERS
def test_decode_matches_reference_tokenizer(files, libraries, name):
    ids = np.random.default_rng(0).integers(0, 51_000, (200, 12)).tolist() + [
        [],
        [127, 50256, 49407],
    ]
    expected = libraries[name].decode_batch(ids, skip_special_tokens=False)
    assert files[name].load().decode(
        pa.array([*ids, None, [None]], TOKEN_IDS_TYPE)
    ).to_pylist() == [*expected, "", ""]


@given(st.lists(st.lists(st.text("ab", max_size=4), unique=True)))
def test_word_cache_returns_correct_ids_after_overflow(batches):
    cache = WordCache(
        lambda words: pa.array(
            [list(word.encode()) for word in words.to_pylist()], TOKEN_IDS_TYPE
        ),
        most_bytes=60,
    )
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            list(word.encode()) for word in words
        ]


def test_rejects_tokenizer_with_cross_word_dependencies(libraries):
    tokenizer_json = libraries[BYTE_TOKENIZER_FILE].to_str()
    strip_normalizer = (
        '"normalizer":{"type":"Strip","strip_left":true,"strip_right":true}'
    )
    with pytest.raises(ValueError, match="independently"):
        BatchTokenizer(tokenizer_json.replace('"normalizer":null', strip_normalizer))


@PARAMETRIZE_TOKENIZERS
def test_codec_matches_reference_on_known_and_unseen_words(
    spark, files, libraries, name
):
    rows = make_rows_with_edge_cases(
        [
            generate_random_text(1, 30_000),
            generate_random_text(2, 3000).replace(" ", ""),
            "a" * 5001 + " " + "=" * 300,
        ]
    )
    codec = LexiconCodec.compile(documents(spark, rows), files[name], words=500)
    lexicon = Transducer(np.load(SparkFiles.get(codec.lexicon_file), mmap_mode="r"))
    counts = Counter(
        f" {word}"
        for _, text in rows
        for word in (text or "").split(" ")[1:]
        if word.isalpha()
    )
    words_by_frequency = sorted(counts, key=lambda word: (-counts[word], word))
    assert np.flatnonzero(
        lexicon.look_up(pa.array(words_by_frequency))[0]
    ).tolist() == list(range(500))

    result = codec.decode(codec.encode(documents(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (
            row.ids
            == libraries[name].encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == libraries[name].decode(row.ids, skip_special_tokens=False)


def test_codec_compiled_from_empty_corpus_still_encodes(spark, files):
    codec = LexiconCodec.compile(documents(spark, []), files[BYTE_TOKENIZER_FILE])
    assert codec.encode(documents(spark, [])).collect() == []
    assert (
        codec.decode(codec.encode(documents(spark, [(1, "New words")]))).first().decoded
        == "New words"
    )


def test_round_trip_digests_match_reference(spark, data_root, libraries):
    texts = dict(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = bpe_round_trip(spark, f"{data_root}/sf0.001").collect()
    assert len(result) == len(texts)
    for doc_id, *actual in result:
        ids = (
            libraries[WORD_TOKENIZER_FILE]
            .encode(texts[doc_id], add_special_tokens=False)
            .ids
        )
        hash_inputs = (
            " ".join(map(str, ids)),
            libraries[WORD_TOKENIZER_FILE].decode(ids, skip_special_tokens=False),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
