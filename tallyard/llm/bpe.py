"""Byte-level BPE without a priority queue of merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible: encoding the pair's bytes yields the same two tokens. The encoder therefore takes the
longest token at each position, found by Aho-Corasick, and backtracks to shorter ones when a pair
is incompatible. Dead-end positions are never retried, so encoding runs in linear time.
(Van Antwerpen and Neubeck, "So many tokens, so little time".)
"""

import json
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tallyard.llm.arrays import to_list_array, lengths_to_offsets, list_lengths
from tallyard.llm.batches import (
    split_ranges_by_size,
    batch_by_bytes,
    map_texts,
    cache_per_worker,
)
from tallyard.llm.boundaries import PieceCache, split_before_spaces, is_plain_byte_level

BATCH_BYTES = 4 * 2**20
MAX_CACHED_PAIRS = 500_000
_IDS_PER_BATCH = 2**20

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letter and digit classes are the same across Unicode versions up to and including Cyrillic.
_VERSION_DEPENDENT_CHARS = regex.compile(r"[^\x00-\u052f]")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `token_ids`: the full `text` encoded as by `tokenizers`, without adding special tokens.

    `tokenizer_file` defines a byte-level BPE and is read on the driver. Special token strings in
    the text map to their ids. Null and empty texts yield an empty list. All rows are kept,
    including duplicates, and an existing `token_ids` column is replaced.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _read_definition(tokenizer_file), Encoder
    )
    ids = map_texts(
        "text", lambda texts: get_encoder().encode(texts), "array<int>", BATCH_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `decoded`: the text of `token_ids`, including special tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 becomes
    U+FFFD. All rows are kept and an existing `decoded` column is replaced.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, _read_definition(tokenizer_file), Decoder
    )

    def decode_ids(ids: pa.Array) -> pa.Array:
        batches = split_ranges_by_size(list_lengths(ids), _IDS_PER_BATCH)
        return pa.concat_arrays(
            [get_decoder().decode(ids[start:stop]) for start, stop in batches]
        )

    return df.withColumn("decoded", arrow_udf(decode_ids, "string")("token_ids"))


def encode_and_decode(
    spark: SparkSession, text: Column | str, tokenizer_file: str
) -> Column:
    """Return a struct of `token_ids` and `decoded`, equivalent to `encode` followed by `decode`.

    Both are computed in one Python worker, whereas the separate steps would each need their own.
    """
    definition = _read_definition(tokenizer_file)
    get_codec = cache_per_worker(
        spark, definition, lambda content: (Encoder(content), Decoder(content))
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["token_ids", "decoded"]
        )

    result_type = "struct<token_ids: array<int>, decoded: string>"
    return map_texts(text, round_trip, result_type, BATCH_BYTES)


class Encoder:
    """Backtracking BPE encoder and its lookup tables.

    Internally, tokens are numbered by merge rank: the 256 bytes, then one per merge. Their bytes
    are stored as Latin-1 strings because the automaton operates on strings.
    """

    def __init__(self, content: bytes):
        definition = json.loads(content)
        alphabet = _byte_alphabet()
        merges = _parse_merges(definition)
        token_strs = [*alphabet, *(left + right for left, right in merges)]
        ranks = {token_str: token for token, token_str in enumerate(token_strs)}

        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._ids = [
            definition["model"]["vocab"][token_str] for token_str in token_strs
        ]
        self._lengths = list(map(len, token_strs))
        self._parts = [None] * 256 + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {
            parts: token for token, parts in enumerate(self._parts) if parts
        }
        self._next_prefix = [
            next(
                (
                    ranks[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in ranks
                ),
                -1,
            )
            for text in token_strs
        ]
        # Match in reverse: the longest match ending at a position is the longest token starting there.
        self._automaton = ahocorasick.Automaton()
        for token, token_str in enumerate(token_strs):
            self._automaton.add_word(token_str.translate(self._to_bytes)[::-1], token)
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

        self._specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._packed_ids: PieceCache[bytes] = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Repeated words are encoded only once."""
        pieces, text_offsets = split_before_spaces(texts)
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for batch in batch_by_bytes(pieces, BATCH_BYTES):
            dict_array = batch.dictionary_encode()
            words = dict_array.dictionary.to_pylist()
            word_ids = self._packed_ids.get(
                words, lambda misses: map(self._encode_piece, misses)
            )
            offsets, packed = _gather(
                pa.array(word_ids, pa.large_binary()), dict_array.indices
            )
            ids.append(np.frombuffer(packed, np.int32))
            counts.append(np.diff(offsets) // 4)
        return to_list_array(
            lengths_to_offsets(np.concatenate(counts))[text_offsets],
            np.concatenate(ids),
        )

    def _encode_piece(self, piece: str) -> bytes:
        ids: list[int] = []
        for part in self._special.split(piece):
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for pretoken in self._runs(part):
                    ids += map(self._ids.__getitem__, self._encode_run(pretoken))
        return array("i", ids).tobytes()

    def _runs(self, text: str) -> list[str]:
        if _VERSION_DEPENDENT_CHARS.search(text):
            pretokens = self._splitter.pre_tokenize_str(text)
            return [pretoken.translate(self._to_bytes) for pretoken, _ in pretokens]
        return [
            pretoken.encode().decode("latin-1")
            for pretoken in _PRETOKENIZE_PATTERN.findall(text)
        ]

    def _encode_run(self, pretoken: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._next_prefix
        compatible = self._compatible
        # Positions are indexed from the end: each is the number of bytes after the current one.
        longest_match, last_position = [], -1
        for position, token in self._automaton.iter(pretoken[::-1]):
            if position != last_position:
                longest_match.append(token)
                last_position = position

        tokens: list[int] = []
        dead_ends = set()
        position = last_position
        token = longest_match[last_position]
        while True:
            next_position = position - lengths[token]
            is_valid = next_position not in dead_ends
            if is_valid and tokens:
                is_valid = compatible.get(pair_key := tokens[-1] << 32 | token)
                if is_valid is None:
                    if len(compatible) >= MAX_CACHED_PAIRS:
                        compatible.clear()
                    is_valid = compatible[pair_key] = self._are_compatible(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if next_position < 0:
                    return tokens
                position = next_position
                token = longest_match[next_position]
            elif (token := next_prefix[token]) < 0:
                dead_ends.add(position)
                token = tokens.pop()
                position += lengths[token]

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking that none across it applies earlier."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class Decoder:
    """BPE decoder that stores all token bytes in one buffer, with offsets indexed by token id."""

    def __init__(self, content: bytes):
        definition = json.loads(content)
        to_bytes = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        bytes_by_id = added_tokens | {
            token_id: token_str.translate(to_bytes).encode("latin-1")
            for token_str, token_id in definition["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        self._unknown = max(bytes_by_id) + 1
        entries = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._table = pa.array(entries, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        offsets, content = _gather(self._table, pa.array(ids))
        text_offsets = offsets[lengths_to_offsets(list_lengths(id_lists))].tolist()
        spans = zip(text_offsets, text_offsets[1:])
        return pa.array(
            [str(content[a:b], "utf-8", "replace") for a, b in spans], pa.string()
        )


def _gather(
    table: pa.LargeBinaryArray, indices: pa.Array
) -> tuple[np.ndarray, memoryview]:
    """Return the offsets and concatenated bytes of the entries at `indices`."""
    _, offsets, content = table.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(indices) + 1)
    return offsets, memoryview(content)[: offsets[-1]]


def _byte_alphabet() -> list[str]:
    """Return the character for each byte in tokenizer files: itself if visible, else a substitute."""
    substitutes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [chr(byte if is_visible[byte] else next(substitutes)) for byte in range(256)]


def _parse_merges(definition: dict) -> list[list[str]]:
    merges = definition["model"]["merges"]
    return [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]


def _read_definition(tokenizer_file: str) -> bytes:
    content = Path(tokenizer_file).read_bytes()
    definition = json.loads(content)
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or not is_plain_byte_level(definition)
        or any(map(model.get, unsupported_options))
        or len({left + right for left, right in _parse_merges(definition)})
        < len(model["merges"])
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level BPE with one merge per token"
        )
    return content
