"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank table.

Each byte is mapped to one character, each token becomes a piece scored by its negated rank, and normalization is
disabled. SentencePiece then merges the lowest-ranked adjacent pair first, matching rank file semantics. The split
pattern's letter and digit classes are pinned to Unicode 16.0, as in tiktoken.
"""

import base64
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from reelkin.llm.batches import as_list_array, as_strings, iter_chunks
from reelkin.llm.frames import document_id, text_or_empty

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits added after Unicode 16.0. Pre-tokenization treats them as symbols.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Limits of the per-task pre-token cache: number of entries, and characters per pre-token.
MAX_CACHED_PRE_TOKENS = 400_000
MAX_CACHED_PRE_TOKEN_LENGTH = 32

_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_RANGES.strip()
    )
    + "]"
)

# Map byte b to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Field numbers and enum values from SentencePiece's public protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_ALGORITHM, _ALGORITHM_BPE = 3, 2
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


class Tokenizer(NamedTuple):
    """A serialized SentencePiece model whose piece ids are ranks, and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: list[bytes], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from distinct `tokens` in rank order, which must include all 256 single bytes."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pieces = [
            {_PIECE_TEXT: _bytes_to_unicode(token).encode(), _PIECE_SCORE: -float(rank)}
            for rank, token in enumerate(tokens)
        ]
        pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
        normalizer_spec = {
            _NORMALIZER_NAME: b"identity",
            _DUMMY_PREFIX: 0,
            _TRIM_SPACES: 0,
            _ESCAPE_SPACES: 0,
        }
        settings = {
            _MODEL_TRAINER: {_TRAINER_ALGORITHM: _ALGORITHM_BPE},
            _MODEL_NORMALIZER: normalizer_spec,
        }
        return cls(
            b"".join(_encode_protobuf({_MODEL_PIECE: piece}) for piece in pieces)
            + _encode_protobuf(settings),
            pattern,
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a local file with a Base64 token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in filter(None, lines)
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"the ranks in {path} must run from 0 without gaps")
        return cls.from_tokens([token for _, token in ranked_tokens], pattern)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids, lossless)``, keeping duplicate rows and null ids.

    Texts are encoded without truncation or special tokens. Null or empty text produces no tokens.
    ``lossless`` is true if the token ids decode back to the original bytes; it is false for invalid UTF-8.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        (*tokenizer, _token_bytes(tokenizer))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pattern, token_bytes = broadcast_tokenizer.value
        encoder = _Encoder(model, pattern)
        for chunk in iter_chunks(batches):
            ids = _unpack_ids(encoder.packed_ids(chunk["text"]))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": ids,
                    "lossless": pc.equal(
                        _joined(ids, token_bytes), chunk["text"].cast(pa.binary())
                    ),
                }
            )

    input_df = documents.select(document_id(), text_or_empty())
    return input_df.mapInArrow(
        encode_batches, "doc_id long, n_tokens long, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` to bytes and return ``(doc_id, decoded)``.

    The result is binary because a slice of token ids may end inside a multi-byte character. It is null if the list
    or any of its ids is null. An out-of-vocabulary id fails the job.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        _token_bytes(tokenizer)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _joined(batch["ids"], broadcast_vocab.value),
                }
            )

    input_df = encoded.select(document_id(), col("ids").cast("array<int>"))
    return input_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single pass, returning both results as bytes in ``(doc_id, packed_ids, decoded)``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format training data loaders read.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        (*tokenizer, _token_bytes(tokenizer))
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model, pattern, token_bytes = broadcast_tokenizer.value
        encoder = _Encoder(model, pattern)
        for chunk in iter_chunks(batches):
            packed = encoder.packed_ids(chunk["text"])
            decoded = _joined(_unpack_ids(packed), token_bytes)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "packed_ids": pa.array(packed),
                    "decoded": decoded,
                }
            )

    input_df = documents.select(document_id(), text_or_empty())
    return input_df.mapInArrow(
        round_trip_batches, "doc_id long, packed_ids binary, decoded binary"
    )


class _Encoder(dict):
    """Encoder that maps pre-tokens to packed token ids, with a bounded cache."""

    def __init__(self, model: bytes, pattern: str):
        self._model = SentencePieceProcessor(model_proto=model)
        self._unknown = self._model.unk_id()
        self._pattern = regex.compile(pattern)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_unicode(pre_token.encode())
        # A pre-token in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        piece_id = self._model.piece_to_id(piece)
        ids = self._model.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= MAX_CACHED_PRE_TOKEN_LENGTH:
            if len(self) >= MAX_CACHED_PRE_TOKENS:
                self.clear()
            self[pre_token] = packed
        return packed

    def packed_ids(self, texts: pa.Array) -> list[bytes]:
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_PATTERN
        ).to_pylist()
        return [
            b"".join(map(self.__getitem__, pre_tokens))
            for pre_tokens in map(
                self._pre_tokens, as_strings(texts), has_newer_unicode
            )
        ]

    def _pre_tokens(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes by reversing the byte-to-Unicode mapping of each piece."""
    model = SentencePieceProcessor(model_proto=tokenizer.model)
    pieces = model.id_to_piece(list(range(model.unk_id())))
    return pa.array(
        [piece.translate(_UNICODE_TO_BYTE).encode("latin-1") for piece in pieces]
    )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    return as_list_array(
        np.frombuffer(b"".join(packed), "<i4"),
        np.array([len(ids) // 4 for ids in packed]),
    )


def _joined(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    tokens = as_list_array(
        token_bytes.take(ids.flatten()), ids.value_lengths().fill_null(0).to_numpy()
    )
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(tokens, pa.scalar(b"")),
        pa.scalar(None, pa.binary()),
    )


def _encode_protobuf(fields: dict[int, int | float | bytes | dict]) -> bytes:
    """Serialize `fields`, keyed by field number, to the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = _encode_protobuf(value) if isinstance(value, dict) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
