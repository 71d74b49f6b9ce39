"""Detect licence texts and notices using the Dice coefficient of word bigrams.

A notice is usually a small part of a document, so templates are compared with candidate passages:
lines, paragraphs, and runs of bigrams that occur in any template. The runs capture notices within
a line or across paragraphs. Two filters prune most comparisons without losing matches: a passage
must have enough bigrams in the template vocabulary, and the template must be of similar size.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from orbitsift.llm import arrays, tasks
from orbitsift.llm.license_templates import LicenseTemplate, build_standard_templates
from orbitsift.llm.words import WordSpans

# Runs are built both without gaps and allowing gaps of up to this many unknown bigrams, such as
# a copyright holder's name.
MAX_GAP = 6
PASSAGE_CACHE_SIZE = 4_096

# Lowercase ASCII letters and replace non-alphanumeric ASCII, except newlines, with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() or chr(byte) == "\n" else ord(" ")
    for byte in range(256)
).lower()
# Latin-1 symbols and general punctuation, such as the copyright sign, dashes and curly quotes.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}]"
_MATCHES_SCHEMA = "licenses array<struct<license: string, dice: double, first_line: int, last_line: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the ``licenses`` detected in each text, plus the top match's ``license`` and ``dice``.

    Texts and templates are tokenised into lowercase alphanumeric words, with "licence" normalised
    to "license", and compared as bigram multisets. A passage matches the template with the highest
    Dice coefficient, provided it is at least ``threshold``. When matches overlap, the one sharing
    the most bigrams with its template is kept. ``licenses`` has one entry per licence, with its
    best coefficient and that passage's 1-based ``first_line`` and ``last_line``. Entries are
    sorted by descending coefficient, then by name.

    If nothing matches, including for null or empty text, the list is empty and the other two
    columns are null. Rows are processed independently, so ids and duplicates have no effect.
    Empty input returns no rows.

    Texts are never truncated. Existing columns with the output names are overwritten, and all
    others are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    templates = build_standard_templates() if templates is None else list(templates)
    scanned_df = tasks.with_computed_columns(
        docs, lambda: LicenseScanner(templates, threshold).scan, _MATCHES_SCHEMA, "text"
    )
    best_match = get("licenses", 0)
    return scanned_df.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def _normalise(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Normalise and tokenise the texts, returning word spans and word hashes."""
    words = WordSpans(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "),
        _NORMALISATION_TABLE,
    )
    hashes = words.hashes()
    british_hash, american_hash = WordSpans(pa.array(["licence license"])).hashes()
    hashes[hashes == british_hash] = american_hash
    return words, hashes


def _count_bigrams(hashes: np.ndarray) -> Counter:
    return Counter(arrays.hash_ngrams(hashes, 2)[:-1].tolist())


class LicenseScanner:
    """Match texts against licence templates, stored as bigram multisets sorted by size."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        def hash_words(texts: list[str]) -> list[np.ndarray]:
            words, hashes = _normalise(pa.array(texts, pa.string()))
            return np.split(hashes, words.bounds[1:-1])

        bags = map(
            _count_bigrams, hash_words([template.text for template in templates])
        )
        required_words = [
            set(word_hashes.tolist())
            for word_hashes in hash_words([t.required for t in templates])
        ]
        self._templates = sorted(
            zip([template.license for template in templates], bags, required_words),
            key=lambda template: template[1].total(),
        )
        self._sizes = [bag.total() for _, bag, _ in self._templates]
        self._known = pd.Index(
            {bigram for _, bag, _ in self._templates for bigram in bag}, np.uint64
        )
        self._threshold = threshold
        # To reach the Dice threshold, the overlap must cover at least this fraction of each side.
        self._least_share = threshold / (2 - threshold) - 1e-9
        self._best_match = lru_cache(PASSAGE_CACHE_SIZE)(self._compare)

    def scan(self, texts: pa.Array) -> tasks.Columns:
        """Return a column containing the list of licence matches for each text."""
        words, hashes = _normalise(texts)
        text_ids = arrays.get_parent_indices(words.counts)
        newline_offsets = np.flatnonzero(words.data == ord("\n"))
        next_word_indices = np.searchsorted(words.starts, newline_offsets)
        newlines_before = np.bincount(next_word_indices, minlength=len(text_ids) + 1)[
            :-1
        ]
        line_ids = np.cumsum(newlines_before)
        is_known = self._known.get_indexer(arrays.hash_ngrams(hashes, 2)) >= 0
        is_known &= np.diff(text_ids, append=-1) == 0

        starts, lengths = _find_candidate_passages(
            text_ids, line_ids, np.cumsum(newlines_before > 1), is_known
        )
        known_prefix_sums = arrays.lengths_to_offsets(is_known)
        known_counts = (
            known_prefix_sums[starts + lengths - 1] - known_prefix_sums[starts]
        )
        is_candidate = (known_counts > 0) & (
            known_counts >= self._least_share * (lengths - 1)
        )
        is_candidate &= self._least_share * (lengths - 1) <= max(self._sizes, default=0)

        matches: list[list] = [[] for _ in range(len(texts))]
        for start, length in set(
            zip(starts[is_candidate].tolist(), lengths[is_candidate].tolist())
        ):
            if match := self._best_match(hashes[start : start + length].tobytes()):
                matches[text_ids[start]].append((*match, start, start + length - 1))
        line_numbers = (
            1 + line_ids - np.searchsorted(newline_offsets, words.text_bounds)[text_ids]
        )
        return [
            [
                _resolve_overlapping_matches(text_matches, line_numbers)
                for text_matches in matches
            ]
        ]

    def _compare(self, passage: bytes) -> tuple[float, int, str] | None:
        """Return the best ``(dice, overlap, licence)`` for a passage's word hashes, or None."""
        hashes = np.frombuffer(passage, np.uint64)
        passage_bag = _count_bigrams(hashes)
        words = set(hashes.tolist())
        size = len(hashes) - 1
        start = bisect_left(self._sizes, size * self._least_share)
        end = bisect_right(self._sizes, size / self._least_share)
        matches = []
        for name, template_bag, required_words in self._templates[start:end]:
            if required_words <= words:
                overlap = (passage_bag & template_bag).total()
                if (
                    dice := 2 * overlap / (size + template_bag.total())
                ) >= self._threshold:
                    matches.append((dice, overlap, name))
        return min(matches, key=lambda m: (-m[0], -m[1], m[2]), default=None)


def _find_candidate_passages(
    text_ids: np.ndarray,
    line_ids: np.ndarray,
    paragraph_ids: np.ndarray,
    is_known: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and word count of each line, paragraph and run of known bigrams."""
    spans = [arrays.runs(text_ids, line_ids), arrays.runs(text_ids, paragraph_ids)]
    known_indices = np.flatnonzero(is_known)
    for gap in (0, MAX_GAP):
        run_starts, counts = arrays.runs(
            text_ids[known_indices],
            np.cumsum(np.diff(known_indices, prepend=0) > gap + 1),
        )
        spans.append(
            (
                known_indices[run_starts],
                known_indices[run_starts + counts - 1] + 2 - known_indices[run_starts],
            )
        )
    starts, lengths = map(np.concatenate, zip(*spans))
    return starts, lengths


def _resolve_overlapping_matches(
    matches: list[tuple], line_numbers: np.ndarray
) -> list[tuple]:
    """Resolve overlaps in favour of more shared bigrams, then keep the best match per licence."""
    covered_indices, best_by_license = set(), {}
    for dice, _, name, first, last in sorted(
        matches, key=lambda m: (-m[1], -m[0], *m[2:])
    ):
        if covered_indices.isdisjoint(range(first, last + 1)):
            covered_indices.update(range(first, last + 1))
            if name not in best_by_license or dice > best_by_license[name][1]:
                best_by_license[name] = (
                    name,
                    dice,
                    int(line_numbers[first]),
                    int(line_numbers[last]),
                )
    return sorted(best_by_license.values(), key=lambda match: (-match[1], match[0]))
