"""SentencePiece encoding and decoding as column functions, with the same results as the sentencepiece library.

Texts are pre-tokenised into words at boundaries that no piece can span. :mod:`shelfmark.llm.merge_rounds` then applies
the BPE merges once per distinct word in a slice. Rows are processed independently, with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfmark.llm.columns import with_struct_fields
from shelfmark.llm.merge_rounds import apply_bpe_merges
from shelfmark.llm.piece_model import SILENT_BYTE, SPACE_MARKER, PieceModel
from shelfmark.llm.texts import (
    apply_in_slices,
    byte_lengths,
    code_points,
    segment_offsets,
    segment_sums,
    struct_array,
)
from shelfmark.operators.arrays import concatenated_ranges, list_lengths

# Translation table for invalid UTF-8 bytes, keyed by the surrogates that ``surrogateescape`` decodes them to.
_INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + byte: None if bytes([byte]) == SILENT_BYTE else "�"
    for byte in range(0x80, 0x100)
}


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode a text as token ids, without BOS or EOS. A null or empty text gives an empty array."""
    return apply_in_slices(partial(_encode, model), "array<int>", text)


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens that :func:`encode` produces, without sending the ids back to Spark."""
    return apply_in_slices(
        lambda texts: _encode(model, texts).value_lengths(), "int", text
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Control ids and nulls are skipped, and each invalid UTF-8 byte becomes U+FFFD.

    An id outside the model's vocabulary raises an error.
    """
    return apply_in_slices(
        partial(_decode, model, pa.array(model.surfaces)), "string", ids
    )


def with_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's token ``ids``, its token count ``n_tokens`` and the text ``decoded`` from the ids.

    ``decoded`` equals the input text, except that null becomes an empty string and U+2581 becomes a space.
    """
    surfaces = pa.array(model.surfaces)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _encode(model, texts)
        n_tokens = ids.value_lengths().cast(pa.int64())
        return struct_array(
            ids=ids, n_tokens=n_tokens, decoded=_decode(model, surfaces, ids)
        )

    return with_struct_fields(
        docs,
        apply_in_slices(
            encode_and_decode, "ids array<int>, n_tokens long, decoded string", "text"
        ),
    )


def _encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    prefix = SPACE_MARKER if model.adds_space else ""
    chars, text_lengths = code_points(
        [
            prefix + text.replace(" ", SPACE_MARKER) if text else ""
            for text in texts.to_pylist()
        ]
    )
    word_offsets = _word_offsets(model, chars, segment_offsets(text_lengths))
    buffers = [None, pa.py_buffer(word_offsets * chars.itemsize), pa.py_buffer(chars)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    word_lengths = byte_lengths(words.dictionary) // chars.itemsize
    distinct_word_chars = np.frombuffer(
        words.dictionary.buffers()[2], chars.dtype, word_lengths.sum()
    )
    piece_ids, n_pieces = apply_bpe_merges(
        model, *_initial_symbols(model, distinct_word_chars, word_lengths)
    )

    ids_per_word = pa.ListArray.from_arrays(segment_offsets(n_pieces), piece_ids).take(
        words.indices
    )
    first_word_indices = word_offsets.searchsorted(segment_offsets(text_lengths))
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(first_word_indices), ids_per_word.values
    )


def _word_offsets(
    model: PieceModel, chars: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return word boundary offsets, splitting between texts and between characters never adjacent in any piece.

    Only the lowest ten bits of each code point are compared. A collision may miss a boundary but never adds one.
    """

    def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left & 0x3FF) << 10 | right & 0x3FF

    is_splittable = np.ones(2**20, bool)
    is_splittable[hash_pairs(*model.neighbours.T)] = False
    is_boundary = np.ones(len(chars) + 1, bool)
    is_boundary[1:-1] = is_splittable[hash_pairs(chars[:-1], chars[1:])]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _initial_symbols(
    model: PieceModel, chars: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial BPE symbols and the symbol count per word.

    Each character maps to one piece. Out-of-vocabulary characters fall back to one piece per UTF-8 byte.
    """
    encoded_chars = pa.array(chars).dictionary_encode()
    ids_per_char = [
        (
            [model.characters[code_point]]
            if code_point in model.characters
            else model.byte_pieces[list(chr(code_point).encode())]
        )
        for code_point in encoded_chars.dictionary.to_pylist()
    ]
    id_lookup = pa.array(ids_per_char, pa.list_(pa.int32()))
    char_indices = encoded_chars.indices.to_numpy()
    starts = id_lookup.offsets.to_numpy()[char_indices]
    n_pieces = list_lengths(id_lookup)[char_indices]
    return id_lookup.values.to_numpy()[
        concatenated_ranges(starts, n_pieces)
    ], segment_sums(n_pieces, word_lengths)


def _decode(model: PieceModel, surfaces: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    offsets = segment_offsets(
        segment_sums(
            ids.is_valid().to_numpy(zero_copy_only=False), list_lengths(id_lists)
        )
    )
    ids = ids.drop_null().to_numpy()
    byte_strings = pc.binary_join(
        pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
    )
    texts = []
    for start, raw_bytes in zip(offsets, byte_strings.to_pylist()):
        stripped = raw_bytes.lstrip(SILENT_BYTE)
        if (
            stripped
            and model.adds_space
            and model.opens_with_space[ids[start + len(raw_bytes) - len(stripped)]]
        ):
            stripped = stripped[1:]
        try:
            texts.append(stripped.decode())
        except UnicodeDecodeError:
            texts.append(
                stripped.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
            )
    return pa.array(texts, pa.string())
