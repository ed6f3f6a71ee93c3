"""Subword vocabularies loaded from ``tokenizers`` library files."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it is a path, or resolve a bare file name against ``$TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"give a path for {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded subwords, split into word-initial and continuation pieces."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], subword_prefix: str = "##"
    ) -> Vocabulary:
        """Build from word pieces, where continuation pieces begin with ``subword_prefix``."""
        encoded = {piece.encode() for piece in pieces}
        prefix = subword_prefix.encode()
        prefixed = {
            piece for piece in encoded if piece.startswith(prefix) and piece != prefix
        }
        continuing = (piece.removeprefix(prefix) for piece in prefixed)
        return cls(frozenset(encoded - prefixed), frozenset(continuing))

    @classmethod
    def from_byte_tokens(cls, tokens: Iterable[bytes]) -> Vocabulary:
        """Build from byte-level tokens, where a leading space marks the start of a word.

        Single bytes can both start and continue a word.
        """
        tokens = set(tokens)
        prefixed = {token for token in tokens if token.startswith(b" ")}
        starting = {token[1:] for token in prefixed} | {
            token for token in tokens if len(token) == 1
        }
        return cls(frozenset(starting), frozenset(tokens - prefixed))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load from the JSON file of a WordPiece or byte-level tokenizer."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        if model["type"] == "WordPiece":
            return cls.from_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        if (tokenizer["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                f"{path} holds neither a WordPiece nor a byte-level vocabulary"
            )
        byte_decoder = _build_byte_decoder()
        return cls.from_byte_tokens(
            bytes(map(byte_decoder.get, token)) for token in model["vocab"]
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Visible bytes represent themselves; the rest are assigned code points in order from U+0100.
    """
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {
        chr(code_point): byte
        for code_point, byte in enumerate([*range(256), *remapped])
    }
