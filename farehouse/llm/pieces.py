"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Text is normalised here with the model's precompiled character map, so the source offset of every
normalised character is known. The model then tokenises that text with its own normalisation
disabled, and the piece widths map the pieces back to source bytes. Neither step requires a
shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farehouse.llm.character_map import CharacterMap
from farehouse.llm.chunks import to_list_array, map_chunks
from farehouse.llm.documents import read_documents, sanitize_text
from farehouse.llm.vocabularies import read_vocabulary

# Protobuf field numbers in the model file.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_WHITESPACE_AS_SUFFIX_FIELD = 24
_COMPILED_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4

# Append to a model to override its normaliser: no character map, no prefix, whitespace preserved.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class SentencePieceModel:
    """A trained SentencePiece model, loaded from its serialised protobuf."""

    def __init__(self, model_proto: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        self._map = CharacterMap(
            normaliser_spec.get(_COMPILED_MAP, b""),
            bool(normaliser_spec.get(_ADDS_PREFIX, True)),
            bool(normaliser_spec.get(_SQUEEZES_SPACES, True)),
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        has_user_symbols = any(
            piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces
        )
        if trainer_spec.get(_WHITESPACE_AS_SUFFIX_FIELD) or (
            has_user_symbols and self._map.compiled
        ):
            raise ValueError(
                "spaces as suffixes and symbols exempt from the map are not supported"
            )
        self._widths = np.array(
            [
                self._width(piece_id, piece[_PIECE_TEXT].decode())
                for piece_id, piece in enumerate(pieces)
            ]
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids ending in EOS, and the ``len(ids) + 1`` byte offsets delimiting them."""
        text, source_offsets = self._map.normalise(source)
        ids = self._segmenter.encode_as_numpy(text)
        widths = self._widths[ids]
        is_unknown = ids == self._processor.unk_id()
        if is_unknown.any():
            surfaces = np.array(self._segmenter.encode_as_pieces(text), object)
            widths[is_unknown] = [len(surface) for surface in surfaces[is_unknown]]
        starts = source_offsets[np.cumsum(widths) - np.maximum(widths, 1)]
        ids = np.append(ids, np.int32(self._processor.eos_id()))
        return ids, np.append(starts, source_offsets[[-1, -1]])

    def decode(self, ids: np.ndarray) -> str:
        return self._processor.decode(ids.tolist()) if len(ids) else ""

    def _width(self, piece_id: int, piece: str) -> int:
        """Count the characters starting in a piece; 0 for a continuation byte like ``<0xA9>``."""
        if self._processor.is_byte(piece_id):
            return int(int(piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece)


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``offsets`` and, optionally, the ``decoded`` text for each row.

    Piece ``i`` covers bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the UTF-8 text. With byte
    fallback, a character's whole span is assigned to its last byte piece. The last id is EOS, with
    an empty span; null or empty text yields only EOS. Rows are encoded independently, so null and
    duplicate document ids pass through, and empty input returns no rows.
    """
    schema = (
        "doc_id bigint, ids array<int>, offsets array<int>"
        + ", decoded string" * decode
    )
    return map_chunks(
        docs.select("doc_id", sanitize_text()),
        partial(_encode_chunk, model, decode),
        schema,
    )


def decode_token_ids(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode a column of token id arrays to text, preserving nulls."""

    def decode(id_lists: pa.Array) -> pa.Array:
        arrays = id_lists.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                None if token_ids is None else model.decode(token_ids)
                for token_ids in arrays
            ],
            pa.string(),
        )

    return F.arrow_udf(decode, "string")(ids)


def _encode_chunk(
    model: SentencePieceModel, decode: bool, rows: pa.RecordBatch
) -> dict:
    ids, offsets = zip(
        *map(model.encode, rows["text"].cast(pa.large_binary()).to_pylist())
    )
    counts = np.array([len(token_ids) for token_ids in ids])
    return {
        "doc_id": rows["doc_id"],
        "ids": to_list_array(np.concatenate(ids), counts),
        "offsets": to_list_array(np.concatenate(offsets), counts + 1),
        **(
            {"decoded": [model.decode(token_ids) for token_ids in ids]}
            if decode
            else {}
        ),
    }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
        if tag & 7:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    model = SentencePieceModel(read_vocabulary(model_file))
    return encode_documents(read_documents(spark, data_dir), model, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (piece_round_trip,)
