"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input data directory. All stages except the last
preserve the input columns. Edge cases follow the operators' conventions: null text is treated as an empty string, and
rows are not dropped for having a null or duplicate ID. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.packing import assemble_sequences, pack_pieces
from monthcast.llm.queries import (
    SEQUENCE_LENGTH,
    build_document_pieces,
    learn_toxicity_lexicon,
)
from monthcast.llm.simhash import drop_near_duplicates
from monthcast.llm.substrings import remove_repeats
from monthcast.session import build_session
from monthcast.sources.dataset import Dataset
from monthcast.storage import Location, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labeled documents in ``sf_dir``."""
    return learn_toxicity_lexicon(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars`` for documents whose text changed."""
    return remove_repeats(docs, recomputed={"n_chars": F.length})


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a training sequence."""
    return pack_pieces(
        build_document_pieces(docs).withColumn("ids_crc32", F.crc32("ids")),
        capacity=SEQUENCE_LENGTH,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Turn a folder's documents into training sequences, written as Parquet with one row per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(arguments)
    spark = build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
