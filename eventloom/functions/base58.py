"""Base58 text for account keys and signatures.

Spark has no base58 built-in (``conv`` stops at base 36), so keys are encoded
and checked by these small per-value helpers, called from Arrow-batched UDFs.
"""

from __future__ import annotations

from functools import lru_cache

# The Bitcoin/Solana base58 alphabet: digits and letters without 0, O, I and l.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_INDEX = {c: i for i, c in enumerate(ALPHABET)}
# All two-digit strings, so a value below 58**2 maps to its text in one lookup.
_PAIRS = [a + b for a in ALPHABET for b in ALPHABET]
_CHUNK = 58 ** 10


def _chunk_text(c: int) -> str:
    """Exactly ten digits of a value below 58**10."""
    parts = []
    for _ in range(5):
        c, r = divmod(c, 58 * 58)
        parts.append(_PAIRS[r])
    return "".join(reversed(parts))


@lru_cache(maxsize=1 << 16)
def encode(raw: bytes) -> str:
    """Base58 text of ``raw``; each leading zero byte becomes a leading '1'.

    The value is split into ten-digit chunks, so long keys need a few big-number
    divisions instead of one per digit; keys repeat a lot, hence the cache.
    """
    zeros = len(raw) - len(raw.lstrip(b"\0"))
    n = int.from_bytes(raw, "big")
    chunks = []
    while n:
        n, r = divmod(n, _CHUNK)
        chunks.append(r)
    text = "".join(_chunk_text(c) for c in reversed(chunks)).lstrip("1")
    return "1" * zeros + text


def decoded_length(text: str) -> int | None:
    """Number of bytes ``text`` decodes to, or None if a character is not base58."""
    n = 0
    for c in text:
        i = _INDEX.get(c)
        if i is None:
            return None
        n = n * 58 + i
    zeros = len(text) - len(text.lstrip("1"))
    return zeros + (n.bit_length() + 7) // 8


def decode(text: str) -> bytes | None:
    """Bytes of a base58 string, or None if it holds a character outside the alphabet."""
    n = 0
    for c in text:
        i = _INDEX.get(c)
        if i is None:
            return None
        n = n * 58 + i
    zeros = len(text) - len(text.lstrip("1"))
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    return b"\0" * zeros + body
