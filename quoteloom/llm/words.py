"""Word tokenization and 64-bit string hashing."""

from collections.abc import Sequence

import numpy as np
import regex
from xxhash import xxh3_64_digest

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into case-folded alphanumeric words."""
    normalized = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", text.decode().casefold()).encode()
    )
    return normalized.translate(_ASCII_SEPARATORS_TO_SPACES).split()


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, strings)), "<u8")
