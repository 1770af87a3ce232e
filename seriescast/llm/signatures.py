"""Search index blocks holding bit-sliced Bloom signatures and exact term frequencies.

Each document has a Bloom filter of its terms. The filters are stored transposed, as in Goodwin et al., "BitFunnel"
(2017): a *slice* holds one bit per document, so a few slices identify the documents that may contain a term. A term is
inserted once for each frequency tier it reaches, which also gives an upper bound on its frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from seriescast.llm.terms import Terms
from seriescast.llm.texts import dictionary_encode, lengths_to_offsets

# Minimum term frequency for each tier.
TIERS = (1, 2, 3, 6, 16)

# Hash probes per (term, tier) entry, and bits per entry in the densest signature of a block.
# Together they limit the false positive rate to about 2%.
_PROBES = 3
_BITS_PER_ENTRY = 10

_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(len(TIERS) * _PROBES)],
    np.uint64,
)
_MULTIPLIERS = _MULTIPLIERS.reshape(len(TIERS), _PROBES, 1)


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each term, used to derive its slice indices."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )


@dataclass(frozen=True)
class IndexBlock:
    """The index for a block of similarly sized documents, numbered from 0.

    ``postings`` holds the sorted keys ``doc_index * len(vocabulary) + term_id``, and ``counts`` their term frequencies.
    """

    vocabulary: pa.Array
    lengths: np.ndarray
    postings: np.ndarray
    counts: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, terms: Terms) -> IndexBlock:
        """Build a block from tokenized texts. At least one text must contain a term."""
        term_ids, vocabulary = dictionary_encode(terms.column())
        lengths = terms.per_text()
        hashes = term_hashes(vocabulary)
        postings, counts = np.unique(
            terms.owners() * len(vocabulary) + term_ids, return_counts=True
        )
        doc_indices, term_ids = np.divmod(postings, len(vocabulary))
        n_slices = _BITS_PER_ENTRY * int(
            np.bincount(doc_indices, np.searchsorted(TIERS, counts, "right")).max()
        )
        signatures = np.zeros((len(lengths), n_slices), bool)
        for min_freq, multipliers in zip(TIERS, _MULTIPLIERS):
            in_tier = np.flatnonzero(counts >= min_freq)
            signatures[
                doc_indices[in_tier],
                _hash_to_slice_indices(
                    hashes[term_ids[in_tier]] * multipliers, n_slices
                ),
            ] = True
        return cls(
            vocabulary, lengths, postings, counts, np.packbits(signatures.T, axis=1)
        )

    @classmethod
    def from_stored(
        cls, vocabulary: pa.Array, n_distinct: np.ndarray, *packed: bytes
    ) -> IndexBlock:
        """Deserialize a block from its vocabulary and the output of :meth:`stored`."""
        n_docs = len(n_distinct)
        offsets = lengths_to_offsets(n_distinct)
        term_ids, counts = (
            np.frombuffer(buffer, f"<u{len(buffer) // offsets[-1]}").astype(np.int64)
            for buffer in packed[:2]
        )
        postings = np.repeat(np.arange(n_docs) * len(vocabulary), n_distinct) + term_ids
        slices = np.frombuffer(packed[2], np.uint8).reshape(-1, -(-n_docs // 8))
        return cls(
            vocabulary,
            np.diff(lengths_to_offsets(counts)[offsets]),
            postings,
            counts,
            slices,
        )

    def stored(self) -> tuple[np.ndarray, bytes, bytes, bytes]:
        """Serialize as the distinct term count per document, then compactly packed term ids, counts and slices."""
        doc_indices, term_ids = np.divmod(self.postings, len(self.vocabulary))
        packed = [
            arr.astype(f"<u{np.min_scalar_type(arr.max()).itemsize}").tobytes()
            for arr in (term_ids, self.counts)
        ]
        return (
            np.bincount(doc_indices, minlength=len(self.lengths)),
            *packed,
            self.slices.tobytes(),
        )

    def holders(self) -> np.ndarray:
        """Return the document frequency of each vocabulary term."""
        return np.bincount(self.postings % len(self.vocabulary))

    def may_reach(self, hashes: np.ndarray) -> np.ndarray:
        """Return a (tier, term, document) mask: 0 where the term frequency is definitely below the tier, else 1."""
        probed = self.slices.take(
            _hash_to_slice_indices(hashes * _MULTIPLIERS, len(self.slices)), axis=0
        )
        tier_matches = np.bitwise_and.reduce(probed, axis=1)
        for lower, higher in zip(tier_matches, tier_matches[1:]):
            higher &= lower
        return np.unpackbits(tier_matches, axis=-1, count=len(self.lengths))

    def occurrences(self, documents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a (document, term) matrix of exact term frequencies for the given documents and term ids."""
        keys = documents[:, None] * len(self.vocabulary) + ids
        positions = np.minimum(self.postings.searchsorted(keys), len(self.postings) - 1)
        return np.where(self.postings[positions] == keys, self.counts[positions], 0)


def _hash_to_slice_indices(hashes: np.ndarray, n_slices: int) -> np.ndarray:
    """Map each hash to a slice index using its upper 32 bits, which multiplicative hashing mixes best."""
    return ((hashes >> 32) * n_slices >> 32).view(np.int64)
