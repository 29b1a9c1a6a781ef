"""Keyed, format-preserving permutation of bounded integers and strings."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """Shifts each value by ``step`` positions along a key-dependent cycle over its entire domain.

    A Feistel network maps each value to its position in the cycle. Unlike the network alone, the cycle has no fixed
    points, even for small domains. To invert the permutation, use the same key and negate ``step``.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, domain_size)``. Each ``tweak`` selects an independent cycle."""
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        position = _feistel_encrypt(keyed_hash, value, domain_size, range(ROUNDS))
        return _feistel_encrypt(
            keyed_hash,
            (position + self.step) % domain_size,
            domain_size,
            range(ROUNDS)[::-1],
        )

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the permutation to a sequence, keeping each symbol within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _feistel_encrypt(keyed_hash, value: int, domain_size: int, rounds: range) -> int:
    """Apply a balanced Feistel network, cycle walking until the result is in range. Reverse ``rounds`` to decrypt."""
    half_bits = (domain_size.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    n_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(bytes([round_index]) + right.to_bytes(n_bytes))
            left, right = (
                right,
                left ^ int.from_bytes(round_hash.digest(n_bytes)) & mask,
            )
        value = right << half_bits | left
        if value < domain_size:
            return value
