"""Split texts at guaranteed token boundaries of a byte-level BPE tokenizer.

The pre-tokenizer splits a text into runs of letters, digits, symbols or whitespace, and BPE never
merges across runs. Pieces split at run boundaries can therefore be encoded independently and
produce the same tokens as the full text.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

Value = TypeVar("Value")

MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32

# The highest whitespace code point in Unicode is U+3000, the ideographic space.
_WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
_IS_SPACE_FIRST_BYTE = np.isin(
    np.arange(256), [space.encode()[0] for space in _WHITE_SPACE]
)
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)

# Match a Latin or CJK letter before a digit or symbol, or a digit before a letter or symbol.
_LETTER = "A-Za-zぁ-ゖ一-龥"
_SIGN = r"!-/:-@\[-`{-~、。，"
_RUN_BOUNDARY_PATTERN = re.compile(
    f"[{_LETTER}](?=[0-9{_SIGN}])|[0-9](?=[{_LETTER}{_SIGN}])"
)


def is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer config uses the default ByteLevel regex and no other preprocessing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized pieces, returning the pieces and per-text offsets.

    Splits occur at the start of a whitespace run, or before a space followed by non-whitespace.
    This is zero-copy: the pieces are new offsets into the same data buffer.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    content = np.frombuffer(data, np.uint8)

    inner_bytes = content[1:-1]
    space_idx = (
        np.flatnonzero((inner_bytes == ord(" ")) | (inner_bytes - ord("\t") <= 4)) + 1
    )
    starts_run = ~_IS_SPACE_LAST_BYTE[content[space_idx - 1]]
    starts_word = (content[space_idx] == ord(" ")) & ~_IS_SPACE_FIRST_BYTE[
        content[space_idx + 1]
    ]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[space_idx[starts_run | starts_word]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pieces, np.searchsorted(boundaries, offsets)


def split_at_run_boundaries(
    piece: str, length: int, special_tokens: list[str]
) -> Iterator[str]:
    """Split a piece without spaces about every `length` characters, never near a special token."""
    max_special_length = max(map(len, special_tokens), default=0)
    start, position = 0, length
    while match := _RUN_BOUNDARY_PATTERN.search(piece, position):
        position = match.end()
        context = piece[
            max(0, position - max_special_length) : position + max_special_length
        ]
        if not any(token in context for token in special_tokens):
            yield piece[start:position]
            start, position = position, position + length
    yield piece[start:]


class PieceCache(Generic[Value]):
    """Bounded cache of computed values for short pieces."""

    def __init__(self) -> None:
        self._known: dict[str, Value] = {}

    def get(
        self, pieces: list[str], compute: Callable[[list[str]], Iterable[Value]]
    ) -> list[Value]:
        """Return the value of each piece, calling `compute` only on the cache misses."""
        values = list(map(self._known.get, pieces))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        if len(self._known) + len(miss_indices) > MAX_CACHED_PIECES:
            # Evict everything except this batch's cache hits, which are likely to be reused.
            self._known = {
                piece: value
                for piece, value in zip(pieces, values)
                if value is not None
            }
        for index, value in zip(
            miss_indices, compute([pieces[index] for index in miss_indices])
        ):
            values[index] = value
            if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[index]] = value
        return values
