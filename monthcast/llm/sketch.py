"""Document fingerprints based on FracMinHash sketches, implemented with built-in Spark functions only.

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range (Irber et al., 2022). All documents
therefore sample the same shingles, and sketch size grows with text length. As a result, a collection's sketch is the
union of its documents' sketches, and containment estimates remain accurate between texts of very different lengths.

A *fingerprint* is a struct of the sorted ``hashes`` and a ``checksum`` of all words, which distinguishes texts too
short to retain any hash. Fingerprints ignore case and the type or amount of whitespace.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.keys import join_salted, with_salt
from monthcast.llm.words import normalize_whitespace
from monthcast.storage import materialize

_MIN_HASH_VALUE = -(2**63)


@dataclass(frozen=True)
class Sketcher:
    """Builds fingerprints that sample one in ``scale`` shingles. They are comparable only if the settings match."""

    shingle_words: int = 5
    scale: int = 4

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text``. Null or empty text has no shingles; a short text is a single shingle."""
        threshold = _MIN_HASH_VALUE + 2**64 // self.scale - 1

        def build_sketch(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            shingles = F.transform(
                starts,
                lambda start: F.xxhash64(
                    *(F.get(words, start + i) for i in range(self.shingle_words))
                ),
            )
            return F.sort_array(
                F.array_distinct(
                    F.filter(shingles, lambda shingle: shingle <= threshold)
                )
            )

        def build_fingerprint(normalized: Column) -> Column:
            words = F.transform(F.split(normalized, " "), lambda word: F.xxhash64(word))
            hashes = F.when(
                normalized != "", _bind_once(words, build_sketch)
            ).otherwise(F.array().cast("array<long>"))
            return F.struct(
                F.xxhash64(normalized).alias("checksum"), hashes.alias("hashes")
            )

        return _bind_once(normalize_whitespace(F.lower(text)), build_fingerprint)

    def with_fingerprints(self, df: DataFrame, **text_cols: str) -> DataFrame:
        """Add a fingerprint column for each ``output_col="text_col"`` argument, replacing any column of that name."""
        return df.withColumns(
            {
                name: self.fingerprint(F.col(text_col))
                for name, text_col in text_cols.items()
            }
        )

    def merge(self, documents: DataFrame, *group_cols: str) -> DataFrame:
        """Return the merged sketch of each document group as one row per ``hash``, so groups can be any size."""
        group = F.struct(*group_cols).alias("group")
        hashes = documents.select(
            group, F.explode(self.fingerprint(F.col("text"))["hashes"]).alias("hash")
        )
        return hashes.distinct().select("group.*", "hash")

    def containment_in(self, documents: DataFrame, merged: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and its estimated ``containment`` in one merged sketch (null if it has no hashes)."""
        sketches = documents.select(
            "doc_id", self.fingerprint(F.col("text"))["hashes"].alias("hashes")
        )
        sketches = materialize(
            sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
        )
        hashes = with_salt(
            sketches.select("row", F.explode("hashes").alias("hash")), "row"
        )
        match_counts = (
            join_salted(hashes, merged.select("hash").distinct(), ["hash"])
            .groupBy("row")
            .count()
        )
        ratio = F.try_divide(F.coalesce("count", F.lit(0)), F.size("hashes"))
        return sketches.join(match_counts, "row", "left").select(
            "doc_id", ratio.alias("containment")
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints. With no hashes, return 1 if the checksums match, else 0."""
    return _overlap_ratio(left, right, F.array_union(left["hashes"], right["hashes"]))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``. With no hashes: 1 if checksums match, else 0."""
    return _overlap_ratio(query, reference, query["hashes"])


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the checksum followed by the hashes as space-separated hexadecimal values."""
    values = F.concat(F.array(fingerprint["checksum"]), fingerprint["hashes"])
    return F.array_join(F.transform(values, lambda value: F.hex(value)), " ")


def _overlap_ratio(left: Column, right: Column, base_hashes: Column) -> Column:
    overlap = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.when(left["checksum"] == right["checksum"], 1.0).otherwise(
        overlap / F.greatest(F.size(base_hashes), F.lit(1))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it per element inside a lambda."""
    return F.transform(F.array(value), func)[0]
