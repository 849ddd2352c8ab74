"""Word splitting on ASCII whitespace: the space and the control characters from tab to carriage return.

Python's ``bytes.split`` and Arrow's ``ascii_split_whitespace`` split on exactly these characters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of whitespace into a single space."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    boundaries = np.flatnonzero(
        np.diff(_IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8)))
    )
    return boundaries[0::2], boundaries[1::2]
