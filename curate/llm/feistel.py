"""Keyed permutations of any finite range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """A family of permutations with no fixed points, one for each ``domain`` name and size.

    A Feistel network defines a secret ordering of the values, and each value maps to its successor in that ordering.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def inverse(self) -> KeyedPermutation:
        """Return the family of inverse permutations."""
        return replace(self, step=-self.step)

    def of_number(self, domain: str, value: int, size: int) -> int:
        """Apply the permutation to a value in ``range(size)``."""
        network = _FeistelNetwork(
            hashlib.sha256(self.key).digest() + f"{domain}/{size:x}/".encode(), size
        )
        return network.decipher((network.encipher(value) + self.step) % size)

    def of_digits(
        self, domain: str, digits: Sequence[int], bases: Sequence[int]
    ) -> list[int]:
        """Apply the permutation to a mixed-radix number and return the resulting digits."""
        value = 0
        for digit, base in zip(digits, bases, strict=True):
            value = value * base + digit
        value = self.of_number(domain, value, math.prod(bases))
        output_digits = []
        for base in reversed(bases):
            value, digit = divmod(value, base)
            output_digits.append(digit)
        return output_digits[::-1]


class _FeistelNetwork:
    """A balanced Feistel network over the smallest perfect square >= ``size``, using cycle walking to stay in range."""

    def __init__(self, secret: bytes, size: int) -> None:
        self.secret = secret
        self.size = size
        self.side = math.isqrt(size - 1) + 1

    def encipher(self, value: int) -> int:
        left, right = divmod(value, self.side)
        while True:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % self.side,
                )
            if (value := left * self.side + right) < self.size:
                return value

    def decipher(self, value: int) -> int:
        left, right = divmod(value, self.side)
        while True:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % self.side, left
            if (value := left * self.side + right) < self.size:
                return value

    def _scramble(self, round_index: int, half: int) -> int:
        stream = hashlib.shake_256(b"%b%x/%x" % (self.secret, round_index, half))
        return int.from_bytes(stream.digest(self.side.bit_length() // 8 + 16), "big")
