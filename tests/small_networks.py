"""Small synthetic test models with the file layout and interface of an exported BERT-style encoder.

The graph is written in the protobuf wire format directly, so that the tests do not need the ``onnx`` package.
"""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

FLOAT, INT64 = 1, 7


def write_network(
    model_dir: Path, vectors: dict[str, list[float]], weights: dict[str, np.ndarray]
) -> str:
    """Write a single-layer attention model and tokenizer for the token ``vectors``. Unknown tokens get a zero vector."""
    embeddings = np.array(list(vectors.values()))
    (model_dir / "model.onnx").write_bytes(
        build_attention_model(
            np.vstack([np.zeros_like(embeddings[:1]), embeddings]), weights
        )
    )
    vocab = {token: token_id for token_id, token in enumerate(["[UNK]", *vectors])}
    tokenizer = Tokenizer(
        models.WordPiece(vocab, unk_token="[UNK]", continuing_subword_prefix="")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def build_attention_model(
    embeddings: np.ndarray, weights: dict[str, np.ndarray]
) -> bytes:
    """Return a serialised ONNX model that maps `input_ids` to `x + softmax(Qx . Kx / sqrt(d)) Vx`."""
    constants = {
        "table": embeddings,
        "query": weights["query"].T / np.sqrt(embeddings.shape[1]),
        "key": weights["key"].T,
        "value": weights["value"].T,
    }
    swap_last_axes = _encode_message((1, "perm"), (8, 0), (8, 2), (8, 1), (20, 7))
    nodes = [
        _encode_node("Gather", ["table", "input_ids"], "x"),
        _encode_node("MatMul", ["x", "query"], "q"),
        _encode_node("MatMul", ["x", "key"], "k"),
        _encode_node("MatMul", ["x", "value"], "v"),
        _encode_node("Transpose", ["k"], "kt") + _encode_message((5, swap_last_axes)),
        _encode_node("MatMul", ["q", "kt"], "logits"),
        _encode_node("Softmax", ["logits"], "attention"),
        _encode_node("MatMul", ["attention", "v"], "context"),
        _encode_node("Add", ["x", "context"], "last_hidden_state"),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "encoder"),
        *((5, _encode_tensor(name, values)) for name, values in constants.items()),
        (11, _encode_value_info("input_ids", INT64)),
        (12, _encode_value_info("last_hidden_state", FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_node(operator: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, operator))


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, FLOAT),
        (8, name),
        (9, values.astype("<f4").tobytes()),
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
