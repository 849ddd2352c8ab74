"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints are within a Hamming radius if and only if their Hamming balls of half that radius intersect. Each
distinct fingerprint therefore emits every *variant* in its half-radius ball, and a single shuffle on the variant
co-locates all neighbors. Fingerprints are deduplicated first, so bucket size is bounded by the size of the ball (65 at
radius 2) regardless of the corpus.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from monthcast.llm.components import connected_components
from monthcast.llm.keys import join_salted, to_keyed_rows, row_key, text_hash, with_salt
from monthcast.llm.words import to_utf8_bytes
from monthcast.llm.workers import make_arrow_udf
from monthcast.storage import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEED = 42
_FINGERPRINT_BITS = 64


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Shingles are ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is a single shingle. A fingerprint
    bit is set if it is set in the XXH64 of more than half of the shingles, so texts with no words have fingerprint 0.
    Fingerprints are linked if their Hamming distance is at most ``radius``. ``component_id`` is the smallest id in the
    connected component, and is null only if all of its ids are null. Other columns are ignored.
    """
    fingerprints = _build_fingerprint_table(documents, shingle_words)
    grouped = join_salted(
        with_salt(fingerprints, "doc_id", "text_hash"),
        _find_group_representatives(fingerprints, radius),
        ["fingerprint"],
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Ties on id are broken by the text hash, and only one of any duplicate rows is kept.
    """
    representatives = _find_group_representatives(
        _build_fingerprint_table(documents, shingle_words), radius
    )
    retained = to_keyed_rows(documents).join(
        representatives.filter(F.col("key") == F.col("leader.key")), "key", "left_semi"
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        retained.withColumn("copy", row_num).filter(F.col("copy") == 1).select("row.*")
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius``.

    Instead of emitting all pairs, each bucket member is linked to the bucket's hub, the member closest to its variant.
    Any two neighbors share a bucket whose hub is at most ``radius // 2`` from the variant, and so within the radius of
    both.
    """
    bit_flips = (
        bits
        for size in range((radius + 1) // 2 + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    # Shuffle the mask instead of the fingerprint: it compresses better, and XOR with the variant recovers the latter.
    variants = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask")
    closest_mask = F.min_by("mask", F.struct(F.bit_count("mask"), "mask")).over(
        Window.partitionBy("variant")
    )
    member, hub = (
        F.col("variant").bitwiseXOR(F.col(mask_col)) for mask_col in ("mask", "closest")
    )
    collisions = variants.withColumn("closest", closest_mask).filter(
        F.col("mask") != F.col("closest")
    )
    pairs = collisions.select(
        F.least(member, hub).alias("a"), F.greatest(member, hub).alias("b")
    ).distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def _build_fingerprint_table(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_arrow_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, size=shingle_words),
        "long",
    )
    return materialize(
        documents.select(
            "doc_id", text_hash(), simhash_udf("text").alias("fingerprint")
        ),
        "simhash",
    )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each fingerprint to its first document's ``key`` and its group representative's id and key (``leader``)."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row_key())
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-simhash",
    )
    components = connected_components(
        link_fingerprints(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(components, "fingerprint"), "linked-simhash")
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = join_salted(
        with_salt(linked.drop("first"), "fingerprint"), representatives, ["component"]
    )
    return distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", "first.key", F.coalesce("leader", "first").alias("leader")
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(words[offset:] for offset in range(min(size, len(words)))),
                    strict=False,
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            votes = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            majority_bits[row] = votes > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))
