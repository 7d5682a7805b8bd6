"""Tokenize texts into words or other terms, stored in flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import lengths_to_offsets, reduce_segments


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> Terms:
        encoded = terms.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each term occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit term hash of each occurrence."""
        term_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64)[
            self.codes
        ]

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one per distinct term, over each text's term occurrences."""
        return reduce_segments(np.add, weights[self.codes], self.offsets)

    def spaced(self, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-occurrence ``values`` with ``gap`` zeros around each text.

        Returns the padded array and each text's start offset in it.
        """
        starts = self.offsets[:-1] + gap * np.arange(1, len(self.offsets))
        return np.insert(values, np.repeat(self.offsets, gap), 0), starts

    def only(self, mask: np.ndarray) -> Terms:
        """Keep only the occurrences of the distinct terms selected by ``mask``."""
        indices = np.flatnonzero(mask[self.codes])
        return Terms(
            self.distinct, self.codes[indices], np.searchsorted(indices, self.offsets)
        )

    def frequencies(self) -> tuple[Terms, np.ndarray]:
        """Return each text's unique terms and their frequencies within that text."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(self.offsets)))
        return Terms(self.distinct, pairs & 0xFFFFFFFF, offsets), counts


def split_words(texts: pa.Array) -> Terms:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _to_non_empty_terms(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_plain_words(texts: pa.Array) -> Terms:
    """Split into lowercase words made of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    return _to_non_empty_terms(pc.ascii_split_whitespace(normalized))


def split_lines(texts: pa.Array) -> Terms:
    return _to_non_empty_terms(pc.split_pattern(texts, "\n"))


def generate_hash_multipliers(seed: str, count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across processes."""
    values = [
        xxhash.xxh3_64_intdigest(f"{seed} {i}".encode()) | 1 for i in range(count)
    ]
    return np.array(values, np.uint64)


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, combine the term hashes at the given relative ``offsets`` into one hash.

    Zero hashes and offsets past the end of the array contribute nothing.
    """
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros_like(hashes)
    for offset, factor in zip(
        offsets, generate_hash_multipliers(f"window {list(offsets)}", len(offsets))
    ):
        combined += padded[offset : offset + len(hashes)] * factor
    return combined ^ (combined >> 32)


def _to_non_empty_terms(term_lists: pa.ListArray) -> Terms:
    terms = term_lists.flatten()
    non_empty = pc.binary_length(terms).to_numpy() > 0
    return Terms.of(
        terms.filter(non_empty),
        lengths_to_offsets(non_empty)[term_lists.offsets.to_numpy()],
    )
