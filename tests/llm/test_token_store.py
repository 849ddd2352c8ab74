import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from monthcast.llm.queries import WORD_TOKENIZER_FILE, stored_tokens
from monthcast.llm.token_store import TokenStore
from tests.llm.corpora import documents, generate_random_text, make_rows_with_edge_cases


def count_scanned_rows(df):
    """Run the query and return the number of rows the ORC scan outputs before Spark applies its own filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_round_trip_is_ordered_by_doc_id(spark, folder, files, libraries):
    rows = make_rows_with_edge_cases(
        [generate_random_text(seed, 20) for seed in range(200)]
        + [generate_random_text(1, 30_000)]
    )[::-1] + [(-(2**62), "first")]
    store = TokenStore(folder).write(
        documents(spark, rows), files[WORD_TOKENIZER_FILE], end_id=2, shards=5
    )
    actual = store.read().orderBy("start").collect()

    encode = libraries[WORD_TOKENIZER_FILE].encode
    expected = Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, rows), files[WORD_TOKENIZER_FILE], end_id=2)


def test_predicate_pushdown_skips_row_groups(spark, folder, files, tmp_path):
    even_ids_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 5) AS text"
    )
    TokenStore(folder).write(
        even_ids_df,
        files[WORD_TOKENIZER_FILE],
        end_id=2,
        shards=1,
        stripe_bytes=64 << 10,
    )
    [orc_file] = map(orc.ORCFile, tmp_path.rglob("*.orc"))
    assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1000)
    assert orc_file.nstripes > 1

    shards_df = spark.read.orc(f"{tmp_path}/shards")
    assert count_scanned_rows(shards_df.filter("doc_id = 20002")) <= 1000
    # An odd id is within a row group's min/max range, so only the Bloom filter can skip that row group.
    assert count_scanned_rows(shards_df.filter("doc_id = 20003")) == 0
    lookup_df = TokenStore(folder).read().filter("doc_id = 20002")
    assert (
        "EqualTo(doc_id,20002)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark, folder, files):
    assert (
        TokenStore(folder)
        .write(documents(spark, []), files[WORD_TOKENIZER_FILE], end_id=2)
        .read()
        .collect()
        == []
    )


def test_query_returns_checksums_of_stored_tokens(spark, data_root, libraries):
    expected, start = [], 0
    for row in (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        token_ids = np.array(
            [
                *libraries[WORD_TOKENIZER_FILE]
                .encode(row.text, add_special_tokens=False)
                .ids,
                2,
            ],
            "<u4",
        )
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(stored_tokens(spark, f"{data_root}/sf0.001").collect()) == expected
