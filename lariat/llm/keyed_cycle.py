"""A keyed, format-preserving cyclic permutation built from a Feistel cipher with cycle walking."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class KeyedCycle:
    """Advances values along a cycle determined by the secret `key`.

    For a given number of steps, the mapping is one-to-one. No value maps to itself unless the number of steps
    is a multiple of the cycle length.
    """

    key: bytes

    def advance(
        self, context: str, symbols: Sequence, alphabets: Sequence[Sequence], steps: int
    ) -> list:
        """Advance `symbols` by `steps` within the domain defined by `alphabets`, one alphabet per position.

        Each `context` has its own cycle.
        """
        domain_size = math.prod(map(len, alphabets))
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        subkey = hmac.digest(self.key, f"{context}:{domain_size:x}".encode(), "sha256")
        position = _feistel_permute(subkey, value, domain_size, range(_FEISTEL_ROUNDS))
        value = _feistel_permute(
            subkey,
            (position + steps) % domain_size,
            domain_size,
            range(_FEISTEL_ROUNDS)[::-1],
        )

        result = []
        for alphabet in reversed(alphabets):
            value, symbol_index = divmod(value, len(alphabet))
            result.append(alphabet[symbol_index])
        return result[::-1]


def _feistel_permute(key: bytes, value: int, domain_size: int, rounds: range) -> int:
    """Permute `value` within [0, `domain_size`). Running the rounds in reverse order inverts the permutation."""
    half_bits = (domain_size.bit_length() + 1) // 2
    n_bytes = half_bits // 8 + 1
    while True:
        halves = list(divmod(value, 1 << half_bits))
        for i in rounds:
            digest = hashlib.shake_128(
                key + bytes([i]) + halves[1 - i % 2].to_bytes(n_bytes)
            ).digest(n_bytes)
            halves[i % 2] ^= int.from_bytes(digest) % (1 << half_bits)
        if (value := halves[0] << half_bits | halves[1]) < domain_size:
            return value
