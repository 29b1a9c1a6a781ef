"""Brute-force reference implementation in plain Python, used to verify the Spark jobs."""

from collections.abc import Iterator
from functools import cache
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

from shelfmark.taxonomy import Taxonomy


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_products(
    folder: str, taxonomy: Taxonomy, desc_type: str = "partial"
) -> tuple[list[dict], list[dict]]:
    """Load the labelled and unlabelled rows with canonical column names."""
    renames = {
        stored: canonical
        for canonical, stored in taxonomy.stored_names(desc_type).items()
    }
    return tuple(
        [
            {renames.get(name, name): value for name, value in row.items()}
            for row in read_table(folder, table)
        ]
        for table in taxonomy.product_tables
    )


def draw(key: int, seed: int = 123) -> float:
    return int(md5(f"{seed}:{key}".encode()).hexdigest(), 16) / 2**128


def split(labelled: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split labelled rows into training and test sets."""
    train = [
        row
        for row in labelled
        if row["leaf"] is not None and draw(row["scan_cd"]) < 0.9
    ]
    train_keys = {row["scan_cd"] for row in train}
    return train, [
        {**row, "text": row["test_text"]}
        for row in labelled
        if row["scan_cd"] not in train_keys
    ]


def filed(labelled: list[dict]) -> list[dict]:
    return [row for row in labelled if row["leaf"] is not None]


class ReferenceModel:
    def __init__(self, folder: str, embed_type: str = "word") -> None:
        def read_map(name: str) -> dict:
            return dict(row.values() for row in read_table(folder, name))

        self.embed_type = embed_type
        self.stop_words = {
            row["word"].lower() for row in read_table(folder, "stop_words")
        }
        self.forms = read_map("lemma_forms")
        self.words = read_map("word_vectors")
        self.pieces = read_map("word_pieces")
        self.size = len(next(iter(self.words.values())))
        self.weights = {
            name: np.reshape(w, (self.size, self.size))
            for name, w in read_map("encoder_weights").items()
        }
        self.vector = cache(self._vector)

    def lemmas(self, text: str | None) -> list[str]:
        tokens = [
            "".join(chars)
            for is_letter, chars in groupby((text or "").lower(), str.isalpha)
            if is_letter
        ]
        return [
            self.forms.get(token, token)
            for token in tokens
            if token not in self.stop_words
        ]

    def pairs(
        self, queries: list[dict], catalogue: list[dict]
    ) -> Iterator[tuple[dict, dict, float]]:
        rows_by_block: dict[str, list[dict]] = {}
        for row in catalogue:
            if row["block"] is not None and self.vector(row["text"]) is not None:
                rows_by_block.setdefault(row["block"], []).append(row)
        for query in queries:
            if (vector := self.vector(query["text"])) is not None:
                for row in rows_by_block.get(query["block"], []):
                    yield query, row, float(vector @ self.vector(row["text"]))

    def best(
        self, queries: list[dict], catalogue: list[dict], threshold: float = -1
    ) -> dict[int, tuple]:
        """Return the highest-scoring pair for each query product, if it meets the threshold."""

        def sort_key(pair: tuple) -> tuple:
            query, row, score = pair
            return (
                -round(score, 9),
                row["scan_cd"],
                row["leaf"],
                query.get("leaf") is None,
                query.get("leaf") or "",
            )

        best_pairs: dict[int, tuple] = {}
        for pair in sorted(self.pairs(queries, catalogue), key=sort_key):
            if round(pair[2], 9) >= threshold:
                best_pairs.setdefault(pair[0]["scan_cd"], pair)
        return best_pairs

    def _vector(self, text: str | None) -> np.ndarray | None:
        embeddings = np.array(
            [vector for lemma in self.lemmas(text) for vector in self._look_up(lemma)]
        )
        if not len(embeddings):
            return None
        if self.embed_type == "elmo":
            embeddings = (
                self._read(embeddings, "forward")
                + self._read(embeddings[::-1], "backward")[::-1]
            )
        if self.embed_type == "bert":
            query, key, value = (
                embeddings @ self.weights[name].T for name in ("query", "key", "value")
            )
            attention = np.exp(query @ key.T / np.sqrt(self.size))
            embeddings = embeddings + attention @ value / attention.sum(
                axis=1, keepdims=True
            )
        mean = embeddings.mean(axis=0)
        # Embeddings that cancel out leave floating-point noise, which must not be normalised to unit length.
        return (
            mean / np.linalg.norm(mean)
            if np.linalg.norm(mean) > 1e-14
            else np.zeros(self.size)
        )

    def _look_up(self, lemma: str) -> list[list[float]]:
        if lemma in self.words:
            return [self.words[lemma]]
        piece_vectors = []
        while lemma and self.embed_type == "bert":
            piece = max(
                (piece for piece in self.pieces if lemma.startswith(piece)),
                key=len,
                default=None,
            )
            piece_vectors += [self.pieces[piece]] if piece else []
            lemma = lemma[len(piece or "?") :]
        return piece_vectors

    def _read(self, embeddings: np.ndarray, direction: str) -> np.ndarray:
        hidden_states = [np.zeros(self.size)]
        for embedding in embeddings:
            hidden_states.append(
                np.tanh(embedding + self.weights[direction] @ hidden_states[-1])
            )
        return np.array(hidden_states[1:])
