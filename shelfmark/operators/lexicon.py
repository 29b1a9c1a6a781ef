"""Broadcast a text model's vocabulary tables and look up token embeddings in them."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfmark.limits import fits_broadcast
from shelfmark.operators.arrays import as_matrix, list_lengths
from shelfmark.operators.encoders import WordSequences
from shelfmark.operators.grouping import union_all
from shelfmark.sources.text_model import TextModel


def lexicon_fits_broadcast(model: TextModel) -> bool:
    entry_bytes = "octet_length(concat_ws('', word, lemma)) + 4 * zeroifnull(array_size(embedding))"
    return fits_broadcast(_entries(model), entry_bytes)


def broadcast_lexicon(model: TextModel) -> Broadcast:
    """Broadcast the vocabulary and one matrix of word and piece embeddings. Check :func:`lexicon_fits_broadcast` first."""
    entries = _entries(model).toArrow()
    stop_words, forms, words, pieces = (
        entries.filter(pc.field("kind") == kind)
        for kind in ("stop", "form", "word", "piece")
    )
    forms, words = forms.filter(pc.field("lemma").is_valid()), words.filter(
        pc.field("word").is_valid()
    )
    piece_to_index = {
        piece: index
        for index, piece in enumerate(pieces["word"].to_pylist(), start=len(words))
    }
    # Use a plain namespace, because executors unpickle the broadcast without access to this package's classes. The
    # dicts are rebuilt during unpickling, once per worker. Stop words map to a lemma of None.
    lexicon = SimpleNamespace(
        lemmas=dict(
            zip(_to_string_list(forms["word"]), _to_string_list(forms["lemma"]))
        )
        | dict.fromkeys(_to_string_list(stop_words["word"])),
        words=dict(zip(_to_string_list(words["word"]), range(len(words)))),
        pieces=piece_to_index,
        longest_piece=max(map(len, piece_to_index), default=0),
        table=as_matrix(
            pa.concat_tables([words, pieces])["embedding"].combine_chunks()
        ),
    )
    return model.spark.sparkContext.broadcast(lexicon)


def look_up(broadcast: Broadcast, token_lists: pa.ListArray) -> WordSequences:
    """Look up each token's lemma embedding, skipping stop words and falling back to word pieces for unknown lemmas."""
    lexicon = broadcast.value
    encoded = token_lists.flatten().dictionary_encode()
    lemmas = [
        lexicon.lemmas.get(token, token)
        for token in _to_string_list(encoded.dictionary)
    ]
    embedding_indices = _lookup_embedding_indices(lemmas, lexicon).take(encoded.indices)
    text_indices = np.repeat(np.arange(len(token_lists)), list_lengths(token_lists))
    lengths = np.bincount(
        text_indices, list_lengths(embedding_indices), len(token_lists)
    ).astype(np.int64)
    return WordSequences(lexicon.table, embedding_indices.flatten().to_numpy(), lengths)


def _entries(model: TextModel) -> DataFrame:
    """Union the model's vocabulary tables, so that measuring and collecting them each take a single Spark job."""
    embedding_expr = "CAST(embedding AS array<float>)"
    tables = [
        model.stop_words.selectExpr("'stop' AS kind", "lower(word) AS word"),
        model.lemma_forms.selectExpr("'form' AS kind", "form AS word", "lemma"),
        model.word_vectors.selectExpr(
            "'word' AS kind", "token AS word", embedding_expr
        ),
    ]
    if model.embed_type == "bert":
        tables.append(
            model.word_pieces.selectExpr(
                "'piece' AS kind", "piece AS word", embedding_expr
            )
        )
    return union_all(tables)


def _to_string_list(values: pa.Array | pa.ChunkedArray) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _lookup_embedding_indices(
    lemmas: list[str | None], lexicon: SimpleNamespace
) -> pa.ListArray:
    """Return each lemma's list of row indices into the embedding matrix."""
    indices = pa.array(map(lexicon.words.get, lemmas), pa.int32())
    is_known = indices.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.cumulative_sum(is_known, dtype=np.int32, include_initial=True)
    word_indices = pa.ListArray.from_arrays(offsets, indices.drop_null())
    if not lexicon.pieces:
        return word_indices
    piece_indices = [
        [] if known else list(_iter_piece_indices(lemma or "", lexicon))
        for lemma, known in zip(lemmas, is_known)
    ]
    return pc.if_else(
        is_known, word_indices, pa.array(piece_indices, word_indices.type)
    )


def _iter_piece_indices(lemma: str, lexicon: SimpleNamespace) -> Iterator[int]:
    """Yield the lemma's word piece indices by greedy longest-prefix match, skipping unmatched characters."""
    start = 0
    while start < len(lemma):
        ends = range(min(start + lexicon.longest_piece, len(lemma)), start, -1)
        piece = next(
            (lemma[start:end] for end in ends if lemma[start:end] in lexicon.pieces),
            None,
        )
        if piece:
            yield lexicon.pieces[piece]
        start += len(piece) if piece else 1
