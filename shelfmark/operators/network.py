"""Text vectorisation with a user-supplied, full-size pretrained neural network."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, size, sort_array, struct
from pyspark.sql.types import ArrayType, DoubleType

from shelfmark.operators.encoders import equal_length_batches
from shelfmark.operators.lemmas import explode_lemmas
from shelfmark.operators.vector_sources import PerTextVectoriser
from shelfmark.sources import folders
from shelfmark.sources.scratch import scratch_folder
from shelfmark.sources.text_model import NETWORK_FILES, Dictionary

# Maps an array of texts to a matrix with one embedding per text.
Network = Callable[[np.ndarray], np.ndarray]


class NetworkVectoriser(PerTextVectoriser):
    """Runs batch inference on the space-joined lemmas of each distinct text.

    ``load_network`` is called once per Python worker, and the network it returns receives ``batch_size`` texts at a
    time. :func:`distribute_onnx_model` creates a loader for ONNX; loaders for other frameworks also work.
    """

    def __init__(
        self,
        dictionary: Dictionary,
        load_network: Callable[[], Network],
        norm_p: int = 2,
        batch_size: int = 512,
    ) -> None:
        self.dictionary = dictionary
        self.norm_p = norm_p
        self._infer = predict_batch_udf(
            load_network, return_type=ArrayType(DoubleType()), batch_size=batch_size
        )

    def pool(self, texts: DataFrame) -> DataFrame:
        ordered_lemmas = sort_array(collect_list(struct("pos", "lemma"))).getField(
            "lemma"
        )
        lemmas = (
            explode_lemmas(texts, self.dictionary)
            .groupBy("text_id")
            .agg(ordered_lemmas.alias("lemmas"))
        )
        pooled = self._infer(array_join("lemmas", " "))
        return lemmas.select(
            "text_id", size("lemmas").alias("n_found"), pooled.alias("pooled")
        )


def distribute_onnx_model(
    spark: SparkSession, model_dir: str, window: int = 512
) -> Callable[[], Network]:
    """Ship a folder's ``model.onnx`` and ``tokenizer.json`` to the executors, and return the loader for them.

    The model takes ``input_ids``, and optionally ``attention_mask`` and ``token_type_ids``; its first output has one
    vector per token. A text longer than ``window`` tokens is read in several windows, and all tokens are averaged.
    The executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """
    # SparkFiles uses one namespace per application, so each model's files get a unique prefix to avoid collisions.
    scratch_dir, prefix = scratch_folder(spark, "network").rsplit("/", 1)
    for name in NETWORK_FILES:
        folders.copy_file(
            spark, f"{model_dir}/{name}", f"{scratch_dir}/{prefix}-{name}"
        )
        spark.sparkContext.addFile(f"{scratch_dir}/{prefix}-{name}")
    return partial(
        _OnnxNetwork, *(f"{prefix}-{name}" for name in NETWORK_FILES), window
    )


class _OnnxNetwork:
    """An executor-side instance of the distributed ONNX model."""

    def __init__(self, model_name: str, tokenizer_name: str, window: int) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(SparkFiles.get(model_name), options)
        self.tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_name))
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.window = window
        self.dimensions = self._token_vectors(np.zeros((1, 1), dtype=np.int64)).shape[
            -1
        ]

    def __call__(self, texts: np.ndarray) -> np.ndarray:
        text_indices, windows = zip(
            *(
                (row, ids)
                for row, text in enumerate(texts)
                for ids in self._windows(text)
            )
        )
        text_indices = np.array(text_indices)
        lengths = np.array([len(ids) for ids in windows])
        token_ids = np.concatenate(windows).astype(np.int64)
        sums = np.zeros((len(texts), self.dimensions))
        for batch, positions in equal_length_batches(lengths):
            np.add.at(
                sums,
                text_indices[batch],
                self._token_vectors(token_ids[positions]).sum(axis=1),
            )
        return sums / np.maximum(np.bincount(text_indices, lengths), 1)[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        """Split the text's token ids into consecutive windows, each with the model's special start and end tokens."""
        if len(ids := self.tokenizer.encode(text).ids) <= self.window:
            return [ids]
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(
            self.window - self.tokenizer.num_special_tokens_to_add(is_pair=False)
        )
        encoding = self.tokenizer.post_process(encoding)
        return [chunk.ids for chunk in (encoding, *encoding.overflowing)]

    def _token_vectors(self, ids: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        return self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
