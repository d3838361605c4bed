"""Helpers for saving a word list as an ONNX classifier in the pretrained transformer export format.

These stub models need no labelled data or downloads, and their scores can be computed by
hand.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from quarterdeck.sources.files import write_bytes

_INT64, _DOUBLE = 7, 11


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(8 * field_number) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(8 * field_number + 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _build_token_sum_graph(logits: np.ndarray, bias: np.ndarray) -> bytes:
    """Build a serialized ONNX model that outputs ``bias`` plus the sum of each token's logits."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    def encode_tensor(name: str, values: np.ndarray) -> bytes:
        dims = [(1, size) for size in values.shape]
        return _encode_message(
            *dims, (2, _DOUBLE), (8, name), (9, values.astype("<f8").tobytes())
        )

    axes_attr = _encode_message((1, "axes"), (8, 1), (20, 7))
    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "each"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "each"),
                (2, "total"),
                (4, "ReduceSum"),
                (5, axes_attr),
                (5, keepdims_attr),
            ),
        ),
        (1, _encode_message((1, "total"), (1, "bias"), (2, "logits"), (4, "Add"))),
        (2, "sum"),
        (5, encode_tensor("weights", logits)),
        (5, encode_tensor("bias", bias)),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("logits", _DOUBLE)),
    )
    return _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))


def save_word_list_model(
    spark: SparkSession,
    model_dir: str,
    biases: Mapping[str, float],
    word_logits: Mapping[str, Sequence[float]],
) -> None:
    """Save a classifier that adds each lowercased word's logits to the per-class ``biases``."""
    # Words never contain a space, so " unknown" is safe to use as the unknown and padding token.
    vocabulary = {
        word: token_id for token_id, word in enumerate([" unknown", *word_logits])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, " unknown"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    logits = np.array([[0.0] * len(biases), *word_logits.values()])
    files = {
        "config.json": json.dumps({"id2label": dict(enumerate(biases))}).encode(),
        "tokenizer.json": tokenizer.to_str().encode(),
        "model.onnx": _build_token_sum_graph(logits, np.array([*biases.values()])),
    }
    for name, content in files.items():
        write_bytes(spark, f"{model_dir}/{name}", content)
