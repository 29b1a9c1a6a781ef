"""Load a SentencePiece BPE model file into lookup arrays."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARKER = "▁"
NO_RANK = np.iinfo(np.int32).max

# Sentinel bytes that never occur in UTF-8. The first marks pieces that decode to nothing, the second invalid bytes.
SILENT_BYTE, INVALID_BYTE = b"\xff", b"\xfe"

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALISER, DENORMALISER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, ADDS_SPACE, SQUEEZES_SPACES, ESCAPES_SPACES = 2, 3, 4, 5
BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary. Memory usage depends only on the model file: a few megabytes for 32,000 pieces."""

    adds_space: bool
    characters: dict[int, int]  # code point -> piece ID
    byte_pieces: np.ndarray  # byte -> piece ID
    neighbours: np.ndarray  # code point pairs that are adjacent in at least one piece
    pairs: (
        np.ndarray
    )  # sorted ``left << 32 | right`` keys of mergeable pairs, followed by a max-value sentinel
    pair_pieces: np.ndarray
    pair_ranks: np.ndarray  # lower ranks merge first; equal scores have equal ranks
    surfaces: list[bytes]  # decoded bytes of each piece
    opens_with_space: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model with byte fallback and no text normalisation. Raise ``ValueError`` for any other model."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normaliser, denormaliser = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALISER, DENORMALISER)
        )
        texts = [entry[PIECE_TEXT].decode() for entry in entries]
        kinds = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
        vocab = {
            text: piece_id
            for piece_id, (text, kind) in enumerate(zip(texts, kinds))
            if kind == NORMAL
        }
        unsupported = {
            "is not a BPE model": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(BYTE_FALLBACK),
            "puts spaces after words": trainer.get(SPACE_AS_SUFFIX),
            "rewrites characters": normaliser.get(CHARACTER_MAP)
            or denormaliser.get(CHARACTER_MAP),
            "rewrites spaces": normaliser.get(SQUEEZES_SPACES, 1)
            or not normaliser.get(ESCAPES_SPACES, 1),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "has characters that are no pieces": set(SPACE_MARKER).union(*vocab)
            - vocab.keys(),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{path} is not supported: it {' and '.join(reasons)}")

        ranks = np.unique(
            [-entry.get(PIECE_SCORE, 0.0) for entry in entries], return_inverse=True
        )[1]
        merges = sorted(
            (vocab[text[:split]] << 32 | vocab[text[split:]], piece_id, ranks[piece_id])
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        pairs, pair_pieces, pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, 0, NO_RANK)]
        ).T
        unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        return cls(
            adds_space=bool(normaliser.get(ADDS_SPACE, 1)),
            characters={
                ord(text): piece_id
                for text, piece_id in vocab.items()
                if len(text) == 1
            },
            byte_pieces=np.array(
                [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            ),
            neighbours=np.array(
                sorted(
                    {(ord(a), ord(b)) for text in vocab for a, b in zip(text, text[1:])}
                )
            ),
            pairs=pairs.copy(),
            pair_pieces=pair_pieces.astype(np.int32),
            pair_ranks=pair_ranks.astype(np.int32),
            surfaces=[
                _piece_surface_bytes(text, kind, unknown_surface)
                for text, kind in zip(texts, kinds)
            ],
            opens_with_space=np.array(
                [text.startswith(SPACE_MARKER) for text in texts]
            ),
        )

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's merge rank (:data:`NO_RANK` if it cannot be merged) and the resulting piece ID."""
        keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return (
            np.where(self.pairs[indices] == keys, self.pair_ranks[indices], NO_RANK),
            self.pair_pieces[indices],
        )


def _piece_surface_bytes(text: str, kind: int, unknown_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(text[3:5]).replace(SILENT_BYTE, INVALID_BYTE)
    return {UNKNOWN: unknown_surface, CONTROL: SILENT_BYTE}.get(
        kind, text.replace(SPACE_MARKER, " ").encode()
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield a protobuf message's field numbers and values. Model files contain only integers, floats and strings."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            length = read_varint() if wire_type == 2 else 4
            value, offset = message[offset : offset + length], offset + length
            yield field_number, (
                value if wire_type == 2 else struct.unpack("<f", value)[0]
            )
        else:
            raise ValueError("not a SentencePiece model file")
