"""Prefix-filter signatures for token sets: single rare tokens and combinations of frequent ones.

See Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).

Tokens are sorted in a global order of ascending frequency. Each rare token is its own signature.
Frequent tokens are hashed into buckets, and in a bucket of arity k every k-combination is a
signature. If a set has n tokens in such a bucket and shares none of these signatures with another
set, the other set is missing at least n - k + 1 of them. The prefix is extended until these
guaranteed mismatches exceed what the threshold allows, so any two similar sets share a signature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

_SIGNATURE_MASK = 2**63 - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme in which a token's document frequency determines its signature arity.

    Tokens in up to ``class_limits[0]`` sets are indexed individually, those up to the next limit
    in pairs, and so on.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def _cell_count(self, tier: int) -> int:
        """Return the buckets per class when the larger set's size is in ``[2**tier, 2**(tier+1))``.

        More buckets mean fewer combinations. However, each can hold k - 1 shared tokens without
        producing a shared signature, and their total must stay below the minimum overlap of a
        similar pair. Sets too small for one bucket fall back to single-token signatures.
        """
        undetected_per_bucket = sum(range(len(self.class_limits) + 1))
        return (math.ceil(self.threshold * 2**tier) - 1) // max(
            undetected_per_bucket, 1
        )

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(signature, reach)`` pairs for a set, given each token's document frequency.

        The reach is the maximum size of a set that can still meet the threshold if this is the
        first signature the two share, given the mismatches so far. Tokens unique to this set count
        as mismatches.
        """
        size, (numerator, denominator) = len(tokens), self.threshold.as_integer_ratio()
        shared = np.flatnonzero(frequencies > 1)
        if size == 0 or len(shared) * denominator < size * numerator:
            return
        shared = shared[np.lexsort((tokens[shared], frequencies[shared]))]
        arities = np.searchsorted(self.class_limits, frequencies[shared]) + 1
        sorted_tokens = list(
            zip(tokens[shared].tolist(), arities.tolist(), strict=True)
        )
        base_tier = size.bit_length() - 1
        for tier in range(base_tier, (size * denominator // numerator).bit_length()):
            min_match_size = (
                -(-size * numerator // denominator) if tier == base_tier else 2**tier
            )
            n_buckets = self._cell_count(tier)
            buckets = defaultdict(list)
            max_overlap = len(shared)
            for token, arity in sorted_tokens:
                reach = max_overlap * (numerator + denominator) // numerator - size
                if reach < min_match_size:
                    break
                if arity == 1 or n_buckets == 0:
                    if arity > 1 or tier == base_tier:
                        yield token & _SIGNATURE_MASK, reach
                    max_overlap -= 1
                else:
                    bucket = buckets[arity, token % n_buckets]
                    for other_tokens in combinations(bucket, arity - 1):
                        yield (token + sum(other_tokens)) & _SIGNATURE_MASK, reach
                    bucket.append(token)
                    max_overlap -= len(bucket) >= arity
