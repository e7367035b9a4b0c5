"""Keyed, format-preserving permutations of integer ranges and strings.

A balanced Feistel network permutes the domain rounded up to an even number of bits. Out-of-range results are
encrypted again (cycle walking; Black and Rogaway, Ciphers with Arbitrary Finite Domains, 2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class Permutation:
    """A cyclic permutation that maps each value to its successor in a secret order derived from the key.

    There are no fixed points unless the domain has a single value. Set ``backwards`` to invert the mapping.
    """

    key: bytes = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    def of_number(self, value: int, size: int, domain: str) -> int:
        """Permute an integer within ``[0, size)``. Each ``domain`` uses a separate permutation."""
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{size}:{domain}:".encode()
        )
        index = _cycle_walk(keyed_hash, value, size, range(ROUNDS))
        return _cycle_walk(
            keyed_hash,
            (index + (-1 if self.backwards else 1)) % size,
            size,
            range(ROUNDS)[::-1],
        )

    def of_string(self, value: str, alphabets: Sequence[str], domain: str) -> str:
        """Map a string to another that uses the same alphabet at each position."""
        number = 0
        for character, alphabet in zip(value, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(character)
        number = self.of_number(number, math.prod(map(len, alphabets)), domain)
        characters = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            characters.append(alphabet[index])
        return "".join(reversed(characters))


def _cycle_walk(keyed_hash, value: int, size: int, rounds: range) -> int:
    """Encrypt ``value`` repeatedly until it is below ``size``. Reverse ``rounds`` to decrypt."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    modulus = 1 << half_bits
    while True:
        left, right = divmod(value, modulus)
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(f"{round_index}:{right}".encode())
            left, right = (
                right,
                left ^ int.from_bytes(round_hash.digest(half_bits // 8 + 1)) % modulus,
            )
        value = right * modulus + left
        if value < size:
            return value
