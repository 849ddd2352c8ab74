from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthcast.llm.queries import BYTE_TOKENIZER_FILE, EOS_TOKEN_ID, SEQUENCE_LENGTH
from monthcast.sources.small import create_small_df
from monthcast.storage import materialize
from tests.llm.corpora import documents, generate_random_text


def write_tables(spark, folder, rows, labels):
    df = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    df.write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, libraries
):
    shared_passage = generate_random_text(100, 60)
    clean = [(doc_id, generate_random_text(doc_id, 60)) for doc_id in range(60)] + [
        (None, generate_random_text(99, 3000)),
        (60, None),
    ]
    # "snark" is a placeholder for a toxic term.
    toxic = [
        (doc_id, f"snark {generate_random_text(doc_id, 40)} snark")
        for doc_id in range(70, 90)
    ]
    duplicates = [(91, clean[0][1].upper()), clean[1], (92, "")]
    overlapping = [
        (93, f"{generate_random_text(93, 90)}\n{shared_passage}"),
        (94, f"{shared_passage} {generate_random_text(94, 90)}"),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean] + [
        (doc_id, 1) for doc_id, _ in toxic[:15]
    ]
    write_tables(spark, tmp_path, clean + toxic + duplicates + overlapping, labels)

    input_docs = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_final = [
        *clean,
        (93, generate_random_text(93, 90)),
        (94, generate_random_text(94, 90)),
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + overlapping, clean + overlapping, expected_final],
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)

    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    encode = libraries[BYTE_TOKENIZER_FILE].encode
    assert dict(token_counts.collect()) == {
        doc_id: len(encode(text or "")) + 1 for doc_id, text in expected_final
    }


def test_cli_packs_all_documents_and_does_not_overwrite_output(
    spark, tmp_path, libraries
):
    rows = [
        (doc_id, generate_random_text(doc_id, 20 + 5 * doc_id)) for doc_id in range(30)
    ]
    write_tables(spark, tmp_path, rows, [])
    args = ["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"]
    corpus_pipeline.main(args)

    actual = []
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= SEQUENCE_LENGTH
        actual += zip(
            sequence.doc_ids,
            map(list, np.split(ids, sequence.offsets[1:])),
            strict=True,
        )
    assert sorted(actual) == [
        (doc_id, [*libraries[BYTE_TOKENIZER_FILE].encode(text).ids, EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
