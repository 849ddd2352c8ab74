"""Score toxicity with a weighted lexicon, matched in a single Aho-Corasick pass over the folded (normalized) text.

Scoring is a map-only operation. A lexicon can be written by hand or learned from labels; see ``lexicon_learning``.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from monthcast.llm.folding import AMBIGUOUS_I_OR_L, fold
from monthcast.llm.workers import make_arrow_udf

TOXICITY_THRESHOLD = 0.5
# Length normalization has almost no effect on texts well below this word count, which bounds the impact of one word.
_SHORT_TEXT_WORDS = 200


class TermMatch(NamedTuple):
    """A match in a folded text: its start and end offsets, and the index of the matched term."""

    start: int
    end: int
    term: int


class TermMatcher:
    """Matches terms (words or phrases) on word boundaries, ignoring matches inside exception phrases.

    The automaton treats i, l and ``AMBIGUOUS_I_OR_L`` as the same character. Each match is then verified against the
    term's spelling, so "fail" matches "fa1l" but not "fall".
    """

    _EXCEPTION = -1

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        spellings_by_key = defaultdict(dict)
        for term_id, phrase in [
            *enumerate(terms),
            *((self._EXCEPTION, phrase) for phrase in exceptions),
        ]:
            if folded := fold(phrase):
                spellings_by_key[self._searchable(folded)][folded] = term_id
        self._automaton = ahocorasick.Automaton()
        for search_key, term_ids in spellings_by_key.items():
            self._automaton.add_word(search_key, term_ids)
        self._automaton.make_automaton()

    def find(self, folded: str) -> list[TermMatch]:
        raw_matches = (
            self._automaton.iter(self._searchable(folded))
            if len(self._automaton)
            else ()
        )
        verified_matches = []
        for end_index, term_ids in raw_matches:
            for spelling, term_id in term_ids.items():
                start, end = end_index - 1 - len(spelling), end_index - 1
                if all(
                    actual in (expected, AMBIGUOUS_I_OR_L)
                    for actual, expected in zip(
                        folded[start:end], spelling, strict=True
                    )
                ):
                    verified_matches.append(TermMatch(start, end, term_id))
        matches, exception_end = [], 0
        for match in sorted(verified_matches, key=lambda m: (m.start, m.term)):
            if match.term == self._EXCEPTION:
                exception_end = max(exception_end, match.end)
            elif match.end > exception_end:
                matches.append(match)
        return matches

    @staticmethod
    def _searchable(folded: str) -> str:
        return f" {folded} ".replace("l", "i").replace(AMBIGUOUS_I_OR_L, "i")


@dataclass(frozen=True)
class Lexicon:
    """A weighted lexicon that scores a text as ``logistic(bias + sum of matched weights / length_norm)``."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def score(self, documents_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with a toxicity score between 0 and 1.

        Only ``text`` is read, without truncation. Null or empty text scores the same as text with no matches.
        """
        return documents_df.withColumn(output_col, self._score_column(documents_df))

    def drop_toxic(
        self, documents_df: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents_df.filter(self._score_column(documents_df) < threshold)

    def _score_column(self, documents_df: DataFrame) -> Column:
        return make_arrow_udf(documents_df.sparkSession, self._scores, "double")("text")

    def _scores(self, texts: pa.Array) -> pa.Array:
        matcher = TermMatcher(self.weights, self.exceptions)
        weights = list(self.weights.values())
        raw_scores = [
            sum(weights[match.term] for match in matcher.find(folded))
            / length_norm(folded)
            for folded in map(fold, texts.to_pylist())
        ]
        return pa.array(logistic(self.bias + np.array(raw_scores)))


def length_norm(folded: str) -> float:
    """Return a normalizer that grows with sqrt(word count), like the standard deviation of the chance match count."""
    return math.sqrt(1 + folded.count(" ") / _SHORT_TEXT_WORDS)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
