"""Exact token counting, using an Arrow UDF that encodes in batches and returns only the counts."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyard.llm.arrays import lengths_to_offsets
from tallyard.llm.batches import (
    split_ranges_by_size,
    batch_by_bytes,
    map_texts,
    cache_per_worker,
)
from tallyard.llm.boundaries import (
    PieceCache,
    split_before_spaces,
    split_at_run_boundaries,
    is_plain_byte_level,
)

BATCH_BYTES = 4 * 2**20
CHUNK_CHARS = 16_384
# Bounds memory use: the tokenizer libraries need a few hundred bytes per token while encoding.
_CHARS_PER_CALL = 65_536

_SPACE_MARKER = "▁"
_SPACE_BETWEEN_WORDS = regex.compile(r"(?<=[\p{Ll}\p{Lu}0-9.,]) (?=[\p{Ll}\p{Lu}0-9])")

TokenCounter = Callable[[pa.Array], np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    batch_bytes: int = BATCH_BYTES,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add an `n_tokens` column with the token count of the full `text`, excluding BOS and EOS.

    `tokenizer_path` points to a `tokenizers` definition or a SentencePiece `.model` file and is
    read on the driver. Texts are processed in batches of `batch_bytes` and split into pieces of up
    to roughly `piece_chars` characters, only at boundaries that cannot change the count. A segment
    with no safe boundary is encoded unsplit, as is every text if the tokenizer's safe boundaries
    are unknown.

    Null and empty texts have zero tokens. Special tokens in a text are counted as the tokenizer
    library counts them. All rows are preserved, including duplicates, and an existing `n_tokens`
    column is overwritten.
    """
    path = Path(tokenizer_path)
    build_counter = (
        _build_sentencepiece_counter
        if path.suffix == ".model"
        else _build_tokenizers_counter
    )
    get_counter = cache_per_worker(
        docs.sparkSession, path.read_bytes(), partial(build_counter, length=piece_chars)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter()(texts), pa.int64())

    return docs.withColumn(
        "n_tokens", map_texts("text", count_batch, "long", batch_bytes)
    )


def _build_tokenizers_counter(content: bytes, length: int) -> TokenCounter:
    definition = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    if not is_plain_byte_level(definition):
        return lambda texts: _lengths(texts.to_pylist(), lambda text: [text], encode)

    special_tokens = [token["content"] for token in definition["added_tokens"]]

    def split_piece(piece: str) -> list[str]:
        return (
            [piece]
            if len(piece) <= length
            else list(split_at_run_boundaries(piece, length, special_tokens))
        )

    def count_piece_tokens(pieces: list[str]) -> list[int]:
        return _lengths(pieces, split_piece, encode).tolist()

    count_cache: PieceCache[int] = PieceCache()

    def count_batch(texts: pa.Array) -> np.ndarray:
        # Split into words so that each distinct word is encoded only once per batch.
        pieces, text_offsets = split_before_spaces(texts)
        piece_counts = [np.zeros(0, np.int64)]
        for batch in batch_by_bytes(pieces, BATCH_BYTES):
            dict_array = batch.dictionary_encode()
            dict_counts = np.array(
                count_cache.get(dict_array.dictionary.to_pylist(), count_piece_tokens)
            )
            piece_counts.append(dict_counts[dict_array.indices.to_numpy()])
        return np.diff(lengths_to_offsets(np.concatenate(piece_counts))[text_offsets])

    return count_batch


def _build_sentencepiece_counter(content: bytes, length: int) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=content)
    vocabulary = model.id_to_piece(list(range(len(model))))
    has_multiword_tokens = any(
        _SPACE_MARKER in token.lstrip(_SPACE_MARKER) for token in vocabulary
    )
    # The space at each split point is dropped, because the model prepends one to every input.
    can_split = not has_multiword_tokens and model.normalize("a") == f"{_SPACE_MARKER}a"

    def split_text(text: str) -> Iterator[str]:
        start = 0
        while can_split and (
            space := _SPACE_BETWEEN_WORDS.search(text, start + length)
        ):
            yield text[start : space.start()]
            start = space.end()
        yield text[start:]

    encode = partial(model.encode, num_threads=1)
    return lambda texts: _lengths(
        texts.to_pylist(), lambda text: list(split_text(text)), encode
    )


def _lengths(
    texts: list[str],
    split: Callable[[str], list[str]],
    encode: Callable[[list[str]], list],
) -> np.ndarray:
    """Return the token count of each text, calling `encode` on batches of roughly equal size."""
    pieces, text_offsets = [], [0]
    for text in texts:
        pieces += split(text)
        text_offsets.append(len(pieces))
    piece_counts: list[int] = []
    for start, stop in split_ranges_by_size(
        np.fromiter(map(len, pieces), np.int64), _CHARS_PER_CALL
    ):
        piece_counts += map(len, encode(pieces[start:stop]))
    return np.diff(lengths_to_offsets(np.array(piece_counts, np.int64))[text_offsets])
