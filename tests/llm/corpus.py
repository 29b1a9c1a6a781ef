"""Synthetic text data for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two\x0bwords\x0c",
    "no break here \x00 \x1f\x85",
    "crème brûlée 🌿 ナミ чай İ",
    "line\n\nline\r\nline\n \n \nline",
    "one",
]


def make_documents_table(texts: list[str | None], **columns: list) -> pa.Table:
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {
            name: pa.array(values, SCHEMA.get(name))
            for name, values in (defaults | columns).items()
        }
    )


def load_sample_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def prose(
    seed: int, n_words: int = 120, syllables: str = "ta ne ri so mu ka le do an is"
) -> str:
    """Generate random text with one to four syllables per word and twelve words per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, n_words, 12)
    )


def perturb_text(text: str, seed: int, n_changes: int = 1) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = prose(rng.getrandbits(32), 1) + "ta"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
