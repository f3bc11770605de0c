"""Word shingles, MinHash signatures and exact Jaccard similarity, computed within a task."""

from typing import NamedTuple

import numpy as np

from seasongap.llm.arrays import (
    lengths_to_offsets,
    factorize,
    splitmix64,
    parent_indices,
    ranges,
    run_starts,
)
from seasongap.llm.texts import WHITESPACE, Texts, split_words

SIGNATURE_SIZE = 128

# Number of distinct shingles per block when computing intersection sizes.
_MATRIX_COLUMNS = 4096


class Shingles(NamedTuple):
    """64-bit hashes of the word shingles in a batch of texts, including duplicates."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "Shingles":
        """Shingle each text. A text under ``width`` words, even if empty, yields one shingle."""
        words = split_words(texts.lower(), WHITESPACE)
        pad_positions = np.repeat(words.bounds[1:], width)
        padded = np.insert(words.vocabulary.hashes()[words.ids], pad_positions, 0)
        counts = np.maximum(np.diff(words.bounds) - width + 1, 1)
        starts = ranges(words.bounds[:-1] + width * np.arange(texts.size), counts)
        factors = splitmix64(np.arange(width)) | np.uint64(1)
        combined_hashes = sum(
            padded[starts + offset] * factor for offset, factor in enumerate(factors)
        )
        return cls(splitmix64(combined_hashes), lengths_to_offsets(counts))

    def signatures(self) -> np.ndarray:
        """Return each text's MinHash signature, with one 16-bit value per hash function."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        factors = splitmix64(np.arange(SIGNATURE_SIZE)).astype(np.uint32) | np.uint32(1)
        min_hashes = [
            np.minimum.reduceat(values * factor, self.bounds[:-1]) for factor in factors
        ]
        return splitmix64(np.column_stack(min_hashes)).astype(np.int16)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return exact pairwise Jaccard similarities between texts in ``left`` and ``right``."""
        num_texts = len(self.bounds) - 1
        pair_keys = np.sort(
            factorize(self.hashes)[0] * num_texts + parent_indices(self.bounds)
        )
        shingle_ids, text_idx = np.divmod(pair_keys[run_starts(pair_keys)], num_texts)
        sizes = np.bincount(text_idx, minlength=num_texts)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        col_idx = np.cumsum(run_starts(shingle_ids[is_shared])) - 1
        text_idx = text_idx[is_shared]

        intersection = np.zeros((len(sizes[left]), len(sizes[right])))
        splits = np.flatnonzero(run_starts(col_idx // _MATRIX_COLUMNS))[1:]
        for rows, columns in zip(
            np.split(text_idx, splits), np.split(col_idx % _MATRIX_COLUMNS, splits)
        ):
            incidence = np.zeros((num_texts, columns.max(initial=0) + 1), np.float32)
            incidence[rows, columns] = 1
            intersection += incidence[left] @ incidence[right].T
        return intersection / (sizes[left, None] + sizes[right] - intersection)


def least_connected(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(num_nodes)
    while len(unmerged := np.flatnonzero(labels[src] != labels[dst])):
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
