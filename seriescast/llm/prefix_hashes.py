"""Fingerprint texts and compare substrings using polynomial prefix hashes.

Entry ``i`` of a prefix array is the sum of ``code_point * base ** position`` over the first ``i``
code points, modulo a prime. The difference of two entries hashes the substring between them, so
substrings can be compared in constant time, and binary search finds the longest common extension
of any two positions in any two texts.

Two 32-bit primes give a collision probability of about 1 in 2 ** 64. The bases are fixed so that
stored fingerprints stay comparable, which means the hashes are not safe against adversarial input.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from seriescast.llm.batches import make_text_udf

# (prime, base) pairs, using the two largest primes below 2 ** 32.
_HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))
_MATCH_SCHEMA = (
    "struct<fingerprint: string, prefix: bigint, suffix: bigint, likeness: double>"
)


class PrefixHashes:
    """Prefix hash arrays for a single text. ``power_tables`` comes from ``compute_base_powers``."""

    def __init__(self, text: str, power_tables: list[np.ndarray]):
        # Add 1 so that a NUL character does not hash the same as an empty string.
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        self.length = len(code_points)
        self._fields = []
        for (prime, _), powers in zip(_HASH_PARAMS, power_tables):
            # Sums of up to 2 ** 32 reduced terms fit in 64 bits, so the modulo is deferred until read.
            prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum(
                code_points * powers[: len(code_points)] % np.uint64(prime),
                out=prefix_sums[1:],
            )
            self._fields.append((prime, prefix_sums.data, powers.data))

    def fingerprint(self) -> str:
        """Return the length and both hashes of the full text as 24 hexadecimal digits."""
        hashes = [
            prefix_sums[self.length] % prime for prime, prefix_sums, _ in self._fields
        ]
        return "".join(f"{value:08x}" for value in (self.length, *hashes))

    def equals(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether the two substrings of ``length`` code points are in bounds and equal."""
        if not (
            0 <= start <= self.length - length
            and 0 <= other_start <= other.length - length
        ):
            return False
        for (prime, prefix_sums, powers), (_, other_prefix_sums, _) in zip(
            self._fields, other._fields
        ):
            # Cross-multiply by the other side's leading power to avoid a modular inverse.
            left = (prefix_sums[start + length] - prefix_sums[start]) * powers[
                other_start
            ]
            right = (
                other_prefix_sums[other_start + length] - other_prefix_sums[other_start]
            ) * powers[start]
            if (left - right) % prime:
                return False
        return True

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Return the longest common extension of the two start positions, in code points."""
        max_length = min(self.length - start, other.length - other_start)
        return _bisect_max_length(
            max_length, lambda length: self.equals(start, other, other_start, length)
        )

    def match(self, other: PrefixHashes) -> dict:
        """Compare with ``other`` and return a match record as described in ``compare_texts``."""
        prefix_length = self.extension(0, other, 0)
        suffix_length = _bisect_max_length(
            min(self.length, other.length) - prefix_length,
            lambda n: self.equals(self.length - n, other, other.length - n, n),
        )
        max_length = max(self.length, other.length)
        return {
            "fingerprint": other.fingerprint(),
            "prefix": prefix_length,
            "suffix": suffix_length,
            "likeness": (
                (prefix_length + suffix_length) / max_length if max_length else 1.0
            ),
        }


def compute_base_powers(max_length: int) -> list[np.ndarray]:
    """Return a table of modular powers for each base, for exponents 0 through ``max_length``."""
    power_tables = []
    for prime, base in _HASH_PARAMS:
        powers = np.ones(1, np.uint64)
        while len(powers) <= max_length:
            multiplier = np.uint64(pow(base, len(powers), prime))
            powers = np.append(
                powers,
                powers[: max_length + 1 - len(powers)] * multiplier % np.uint64(prime),
            )
        power_tables.append(powers)
    return power_tables


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and its ``matches`` against each of ``others``.

    Each match holds the other text's ``fingerprint``, the lengths in code points of the common
    ``prefix`` and the non-overlapping common ``suffix``, and ``likeness``: their sum divided by the
    length of the longer text. Equal texts have equal fingerprints and a ``likeness`` of 1, even if
    they are empty or null.
    """

    def compare_batch(*columns: pa.Array) -> list[dict]:
        return [
            {
                "fingerprint": reference.fingerprint(),
                "matches": [reference.match(other) for other in candidates],
            }
            for reference, *candidates in _iter_prefix_hashes(*columns)
        ]

    return_type = f"struct<fingerprint: string, matches: array<{_MATCH_SCHEMA}>>"
    return make_text_udf(compare_batch, return_type)(text, *others)


def fingerprint(text: Column | str) -> Column:
    """Return only the ``fingerprint`` field of ``compare_texts``."""
    return compare_texts(text)["fingerprint"]


def longest_common_extensions(
    left: Column | str, right: Column | str, start_pairs: Column | str
) -> Column:
    """Return the longest common extension, in code points, for each pair in the array ``start_pairs``.

    Positions are zero-based. Two substrings are equal if the extension of their start positions is
    at least their length. A null or out-of-bounds position yields 0, and a null ``start_pairs``
    yields an empty array.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, pair_lists: pa.Array
    ) -> list[list[int]]:
        return [
            [
                (
                    left_hashes.extension(pair[0], right_hashes, pair[1])
                    if pair and None not in pair
                    else 0
                )
                for pair in pairs or []
            ]
            for (left_hashes, right_hashes), pairs in zip(
                _iter_prefix_hashes(left_texts, right_texts), pair_lists.to_pylist()
            )
        ]

    return make_text_udf(compute_extensions, "array<bigint>")(left, right, start_pairs)


def _iter_prefix_hashes(*columns: pa.Array) -> Iterator[list[PrefixHashes]]:
    power_tables = compute_base_powers(
        max(pc.max(pc.binary_length(texts)).as_py() or 0 for texts in columns)
    )
    for row in zip(*columns):
        yield [PrefixHashes(text.as_py() or "", power_tables) for text in row]


def _bisect_max_length(limit: int, predicate: Callable[[int], bool]) -> int:
    """Return the largest length up to ``limit`` satisfying ``predicate``, assuming all shorter ones do too."""
    return bisect.bisect_left(
        range(1, limit + 1), True, key=lambda length: not predicate(length)
    )
