"""Exact tokenization, accelerated by a per-worker cache.

Text is split into *pre-tokens* at boundaries that no vocabulary token can span. The tokenizer library encodes each
distinct pre-token, and the worker caches the result. If a tokenizer has no known safe boundaries, each text is
treated as a single pre-token, which is slower but still exact.
"""

import json
import os
import re
import struct
from abc import ABC, abstractmethod
from pathlib import Path
from weakref import proxy

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteloom.llm.workers import WorkerState

ID_BYTES = 4
CACHE_ENTRIES = 600_000
MAX_CACHE_KEY_BYTES = 48

# The configuration that identifies a tokenizer that lowercases text and encodes it word by word.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Encoder(ABC):
    """A process-local tokenizer. ``cache`` maps each pre-token to its ids, packed as little-endian 32-bit integers."""

    def __init__(self) -> None:
        self.cache = _TokenCache(self)

    @abstractmethod
    def pre_tokens(self, text: bytes) -> list[bytes]:
        """Split a text into pre-tokens whose concatenated encodings equal the encoding of the full text."""

    @abstractmethod
    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token with the tokenizer library, bypassing the cache."""

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.cache.__getitem__, self.pre_tokens(text)))


class BroadcastTokenizer:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, broadcast to the workers.

    Relative paths are resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self._encoder = WorkerState(spark, load_encoder, file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        """Return this process's encoder. The encoder and its cache are reused until the worker runs an unrelated task."""
        return self._encoder.value


def load_encoder(suffix: str, content: bytes) -> Encoder:
    return (
        _SentencePieceEncoder(content)
        if suffix == ".model"
        else _select_encoder_class(content)(content)
    )


def _select_encoder_class(content: bytes) -> type[Encoder]:
    """Select the encoder class for a ``tokenizers`` file.

    The vocabulary parsed here is freed before the library loads its own copy.
    """
    config = json.loads(content)
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if all(
        re.fullmatch(r"<\|\w+\|>", token["content"]) for token in config["added_tokens"]
    ):
        steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
        if steps == (_WORDWISE_NORMALIZERS, _WORDWISE_PRE_TOKENIZERS):
            return _WordEncoder
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            splits_at_spaces
            and not normalizer
            and not any(token["rstrip"] for token in config["added_tokens"])
        ):
            return _ByteLevelEncoder
    return _WholeTextEncoder


class _TokenCache(dict):
    def __init__(self, encoder: Encoder) -> None:
        # A weak reference avoids a cycle, so the encoder and cache are freed as soon as the encoder is unreferenced.
        self._encoder = proxy(encoder)

    def __missing__(self, pre_token: bytes) -> bytes:
        ids = self._encoder.encode(pre_token)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= MAX_CACHE_KEY_BYTES:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[pre_token] = packed
        return packed


class _WholeTextEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def pre_tokens(self, text: bytes) -> list[bytes]:
        return [text]

    def encode(self, pre_token: bytes) -> list[int]:
        return self._tokenizer.encode(pre_token.decode(), add_special_tokens=False).ids


class _ByteLevelEncoder(_WholeTextEncoder):
    """Encoder for byte-level BPE, where a space is part of the following token."""

    _BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")

    def pre_tokens(self, text: bytes) -> list[bytes]:
        return self._BEFORE_SPACE.split(text)


class _WordEncoder(_WholeTextEncoder):
    """Encoder for BPE over lowercased words. Whitespace is discarded."""

    _COMMA_AFTER_LETTER, _STOP_AFTER_LETTER = re.compile(rb",(?<=[a-z].)"), re.compile(
        rb"\.(?<=[a-z].)"
    )
    _SMALL_LETTERS = re.compile("[a-zß-öø-ÿά-ώа-џ]+")
    # Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
    _STAND_INS = {
        byte: 256 + index
        for index, byte in enumerate([*range(33), *range(127, 161), 173])
    }

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._tokenize_word = self._tokenizer.model.tokenize

    def pre_tokens(self, text: bytes) -> list[bytes]:
        """Split into words, lowercasing and separating punctuation so "Word," and "word" share a cache entry.

        Normalization is skipped if it could alter a special token or change how a combining mark (lead byte CC or
        CD) composes with its base letter.
        """
        if b"<|" in text or b"\xcc" in text or b"\xcd" in text:
            return text.split()
        return self._STOP_AFTER_LETTER.sub(
            b" .", self._COMMA_AFTER_LETTER.sub(b" ,", text.lower())
        ).split()

    def encode(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token, skipping normalization for words of common lowercase letters, where it is a no-op."""
        if self._SMALL_LETTERS.fullmatch(word := pre_token.decode()):
            byte_level_word = (
                word
                if word.isascii()
                else pre_token.decode("latin-1").translate(self._STAND_INS)
            )
            return [token.id for token in self._tokenize_word(byte_level_word)]
        return super().encode(pre_token)


class _SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece, which represents a space as ``▁`` and prepends one to every non-empty text."""

    _SPACE_AFTER_WORD = re.compile(rb" (?<=[^ ] )(?!\Z)")

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = map(self._processor.id_to_piece, range(self._processor.vocab_size()))
        preserves_text = self._processor.normalize(" A  ﬁ\t ") == "▁▁A▁▁ﬁ\t▁"
        self._cuts_at_spaces = preserves_text and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def pre_tokens(self, text: bytes) -> list[bytes]:
        """Split on spaces if safe. Each split consumes one space, which the library prepends to the next pre-token."""
        if not self._cuts_at_spaces:
            return [text]
        text = text.replace("▁".encode(), b" ")
        has_extra_spaces = b"  " in text or text.startswith(b" ") or text.endswith(b" ")
        return (
            self._SPACE_AFTER_WORD.split(text) if has_extra_spaces else text.split(b" ")
        )

    def encode(self, pre_token: bytes) -> list[int]:
        return self._processor.encode(pre_token.decode())
