"""Word shingle multisets (bags) and their BagMinHash signatures.

Implements Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each element's
hash seeds a Poisson point process. A point has an arrival time, a weight level and a signature
component, and is accepted for a bag if the element's weight is at least that level. Each component
stores the minimum arrival time of its accepted points. The probability that two bags match on a
component is exactly their weighted Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orbitsift.llm import arrays
from orbitsift.llm.words import WordSpans


@dataclass(frozen=True)
class MultisetBatch:
    """Batched multisets: distinct 64-bit ``elements``, integer ``weights``, offsets ``bounds``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return arrays.sum_segments(self.weights, self.bounds)

    def occurrences(self) -> np.ndarray:
        """Hash each (element, occurrence index) pair so set overlap equals multiset overlap."""
        return arrays.hash_with_salt(
            np.repeat(self.elements, self.weights),
            arrays.concat_ranges(0, self.weights),
        )


def count_shingles(texts: pa.Array, shingle_size: int) -> MultisetBatch:
    """Count the occurrences of each ``shingle_size``-word shingle in each text.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = WordSpans(texts)
    word_counts = words.counts
    padded_offsets = arrays.lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        words.hashes()
    )
    starts, shingle_counts = arrays.find_ngram_starts(padded_offsets, shingle_size)
    shingles = arrays.hash_ngrams(padded_hashes, shingle_size)[starts]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    run_starts, weights = arrays.runs(
        arrays.get_parent_indices(shingle_counts), shingles
    )
    return MultisetBatch(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(bags: MultisetBatch, n_components: int) -> np.ndarray:
    """Return one signature per bag: the minimum arrival time per component (inf for an empty bag).

    Each element's process is split into independent processes over the weight ranges (0, 1],
    (1, 2], (2, 4], ..., each with a rate equal to its width. Only ranges starting below the
    element's weight are sampled. A point's level bits select its level by bisecting the range.
    A process stops once its time exceeds every component of its bag's signature, so most elements
    of a large bag generate only one or two points.
    """
    signatures = np.full((len(bags.bounds) - 1, n_components), np.inf)
    n_ranges = 1 + np.frexp(bags.weights - 1)[1]
    element_idx = arrays.get_parent_indices(n_ranges)
    range_idx = arrays.concat_ranges(0, n_ranges)
    bag_idx = arrays.get_parent_indices(np.diff(bags.bounds))[element_idx]
    seeds = arrays.hash_with_salt(bags.elements[element_idx], range_idx)
    lower_bounds = (1 << range_idx) >> 1
    widths = np.maximum(lower_bounds, 1)
    level_limits = bags.weights[element_idx] - lower_bounds
    last_times = np.zeros(len(seeds))

    n_sampled = 0
    while len(seeds):
        # Few processes stay active for long, so sample progressively larger batches of points.
        steps = np.arange(n_sampled, n_sampled + 1 + n_sampled // 4)
        n_sampled += len(steps)
        bits = arrays.hash_with_salt(seeds, steps[:, None])
        uniform = ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
        times = last_times - np.cumsum(np.log(uniform), axis=0) / widths
        bits = (arrays.mix64(bits) >> np.uint64(1)).view(np.int64)
        accepted = (bits >> 32) & (widths - 1) < level_limits
        flat_idx = bag_idx * n_components + ((bits & 0xFFFFFFFF) * n_components >> 32)
        np.minimum.at(
            signatures.ravel(),
            flat_idx.ravel(),
            np.where(accepted, times, np.inf).ravel(),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seeds = seeds[active]
        bag_idx = bag_idx[active]
        last_times = times[-1][active]
        widths = widths[active]
        level_limits = level_limits[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band."""
    n_bags, n_components = signatures.shape
    hashed = arrays.hash_with_salt(
        arrays.mix64(signatures.view(np.uint64)), np.arange(n_components)
    )
    return (
        hashed.reshape(n_bags, n_bands, n_components // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
