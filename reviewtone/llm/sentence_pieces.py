"""SentencePiece encoding and decoding of DataFrames, built on the ``transducer`` module. No shuffle is required."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewtone.llm.piece_model import PieceType, Piece, PieceModel
from reviewtone.llm.tables import select_id_and_text
from reviewtone.llm.tasks import (
    ModelFile,
    build_list_array,
    map_chunks,
    lengths_to_offsets,
)
from reviewtone.llm.transducer import SPACE, Lexicon, Normaliser
from reviewtone.llm.words import (
    WordTokenCache,
    from_byte_buffers,
    gather_token_ids,
    to_byte_buffers,
)

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row of ``docs(doc_id, text)`` with the unigram or BPE model at ``model_path``.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``, which is true if the text round-trips. It is false
    if normalisation changed the text or the text contains the space marker U+2581. Null text produces nulls, empty
    text produces no ids, and long text is not truncated. Ties between equal-weight paths go to the longer final
    piece. Null document ids and duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    codec = ModelFile(docs.sparkSession, model_path, PieceCodec)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        ids = codec.get().encode(chunk["text"])
        return [
            chunk["doc_id"],
            ids,
            pc.list_value_length(ids),
            pc.equal(codec.get().decode(ids), chunk["text"]),
        ]

    schema = "doc_id bigint, ids array<int>, n_tokens bigint, lossless boolean"
    return map_chunks(
        select_id_and_text(docs), encode_chunk, schema, max_bytes=2 * 2**20
    )


def decode_ids(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of ``encoded_df(doc_id, ids)`` into ``doc_id`` and ``text``.

    A null ``ids`` array produces null text. Control pieces are dropped, null or out-of-vocabulary ids decode as
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = ModelFile(encoded_df.sparkSession, model_path, PieceCodec)

    def decode_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], codec.get().decode(chunk["ids"])]

    typed_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return map_chunks(
        typed_df, decode_chunk, "doc_id bigint, text string", sized_by="ids"
    )


class PieceCodec:
    """A compiled SentencePiece model that encodes and decodes Arrow arrays."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._normalise = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._word_ids = WordTokenCache(self._encode_words)
        self._pieces_span_words = any(
            re.search(f"[^{SPACE}]{SPACE}", piece.text) for piece in model.pieces
        )
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.large_binary()
        )
        self._model = model
        # Byte pairs that a piece can span: the pair occurs in a piece, or its second byte is a UTF-8 continuation byte.
        self._joined = np.tile(np.arange(256) & 0xC0 == 0x80, 256)
        self._joined[
            [
                a << 8 | b
                for piece in model.pieces
                for a, b in pairwise(piece.text.encode())
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word. Splitting where no piece can span is safe because all paths converge there."""
        normalised = [self._normalise(text or "") for text in texts.to_pylist()]
        data, text_starts = to_byte_buffers(pa.array(normalised, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        is_boundary[_find_word_starts(data)] |= not self._pieces_span_words
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, text_starts)
        offsets, ids = gather_token_ids(
            self._word_ids.of(words.dictionary), words.indices, word_offsets
        )
        # Collapse consecutive unknown characters within a text into a single id.
        unknown_positions = np.flatnonzero(ids == self._lexicon.unknown_id)
        repeats = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return build_list_array(
            offsets - np.searchsorted(repeats, offsets),
            np.delete(ids, repeats),
            texts.is_null(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into text by inverting the lexicon's mapping."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lexicon.unknown_id
        )
        data, offsets = to_byte_buffers(self._surfaces.take(ids))
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = []
        for start, stop in pairwise(row_offsets):
            text_start = offsets[start] + self._added_spaces(ids[start:stop])
            piece_ends = offsets[start + 1 : stop + 1]
            # Split at empty pieces so that the bytes on either side are not decoded as one character.
            boundaries = [
                text_start,
                *piece_ends[piece_ends == offsets[start:stop]].clip(text_start),
                offsets[stop],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[low:high].tobytes())
                    for low, high in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            np.array(self._lexicon.shortest_path(word), "<i4").tobytes()
            for word in words
        ]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that the normaliser would have added or removed."""
        model, n_spaces = self._model, 0
        for piece in (
            model.pieces[id]
            for id in ids
            if model.pieces[id].kind is not PieceType.CONTROL
        ):
            n_spaces += piece.text.startswith(SPACE) and (
                model.add_dummy_prefix or model.remove_extra_spaces
            )
            if piece.text != SPACE or not model.remove_extra_spaces:
                break
        return n_spaces


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of space markers in UTF-8 data."""
    lead_byte, middle_byte, last_byte = SPACE.encode()
    candidates = np.flatnonzero(data == lead_byte)
    marker_offsets = candidates[
        (data[candidates + 1] == middle_byte) & (data[candidates + 2] == last_byte)
    ]
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind is PieceType.BYTE:
        return bytes.fromhex(piece.text[3:5])
    special_surfaces = {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
    return special_surfaces.get(piece.kind, piece.text.replace(SPACE, " ")).encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
