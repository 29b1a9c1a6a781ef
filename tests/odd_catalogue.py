"""Generate a small synthetic catalogue that covers input edge cases.

It includes nulls in every nullable column, exact duplicates, revisions with equal timestamps, tied scores, zero
vectors, unusual Unicode scripts, and heavy skew towards one block, one key, one till description and one row.
"""

import datetime
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.taxonomy import TAXONOMIES, Taxonomy

DIMENSIONS = 8
PRODUCT_TYPES = ("soap", "tea", "battery", "crème", "чай")
PRODUCT_ATTRIBUTES = ("green", "mild", "large", "fresh", "pure", "dry")
EDGE_CASE_TEXTS = (
    None,
    "",
    "12 / 24",
    "For THE",
    "nothing",
    "plus minus",
    "Don't 2x90ML\ttea",
    "crème 🌿 <b>SOAP</b>",
    "grn bttry",
    "thee teas",
    "unheard of ナミ",
)
BLOCKS = ("bath", "Bath", "bath ", "drinks", "", None)
# Some leaves also appear in BLOCKS because each taxonomy uses the other's leaf categories as blocking keys.
LEAVES = (
    "A",
    "a",
    "A ",
    "B",
    "Ä",
    "🌿",
    "Ａ",
    "x:y",
    "bath",
    "drinks",
    "misc",
    "unknown",
)
HOT_KEY = 7


def write(output_dir: Path, rows_per_table: int = 240) -> str:
    """Write all product and model tables to ``output_dir`` as Parquet files."""
    tables = _make_model_tables()
    for seed, taxonomy in enumerate(TAXONOMIES):
        for name in taxonomy.product_tables:
            is_labelled = name == taxonomy.labelled_table
            tables[name] = _products(
                taxonomy,
                is_labelled,
                rows_per_table,
                random.Random(2 * seed + is_labelled),
            )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_model_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(0)

    def make_vector(scale: float, size: int = DIMENSIONS) -> np.ndarray:
        return (np.rint(rng.normal(0, scale, size) * 256) / 256).astype(np.float32)

    word_vectors = {
        **{word: make_vector(1.0) for word in PRODUCT_TYPES},
        **{word: make_vector(0.45) for word in (*PRODUCT_ATTRIBUTES, "the", "plus")},
    }
    word_vectors.update(minus=-word_vectors["plus"], nothing=make_vector(0.0))
    piece_vectors = {
        piece: make_vector(0.5)
        for piece in (
            "b",
            "bt",
            "ttr",
            "t",
            "r",
            "g",
            "gr",
            "n",
            "un",
            "e",
            "ea",
            "ear",
        )
    }
    lemma_by_form = {
        "soaps": "soap",
        "teas": "tea",
        "batteries": "battery",
        "thee": "the",
        "dried": "drying",
        "drying": "dry",
    }
    matrices = {
        name: make_vector(0.3, DIMENSIONS**2)
        for name in ("forward", "backward", "query", "key", "value")
    }
    return {
        "stop_words": pa.table({"word": ["The", "for", "for", "OF", "don't"]}),
        "lemma_forms": pa.table(
            {"form": list(lemma_by_form), "lemma": list(lemma_by_form.values())}
        ),
        "word_vectors": pa.table(
            {"token": list(word_vectors), "embedding": list(word_vectors.values())}
        ),
        "word_pieces": pa.table(
            {"piece": list(piece_vectors), "embedding": list(piece_vectors.values())}
        ),
        "encoder_weights": pa.table(
            {"matrix_name": list(matrices), "weights": list(matrices.values())}
        ),
    }


def _products(
    taxonomy: Taxonomy, is_labelled: bool, n_rows: int, rng: random.Random
) -> pa.Table:
    text_columns = [
        "partial_desc",
        "full_desc",
        *(["partial_desc_test", "full_desc_test"] if is_labelled else []),
    ]
    category_columns = [
        *(taxonomy.levels.values() if is_labelled else []),
        taxonomy.block,
    ]
    string_fields = [
        (name, pa.string()) for name in ("scan_desc", *text_columns, *category_columns)
    ]
    schema = pa.schema(
        [("scan_cd", pa.int64()), *string_fields, ("updated_at", pa.timestamp("us"))]
    )
    rows = [
        _make_product_row(taxonomy, text_columns, is_labelled, rng)
        for _ in range(n_rows * 5 // 6)
    ]
    duplicate_row = {
        **_make_product_row(taxonomy, text_columns, is_labelled, rng),
        **dict.fromkeys(text_columns, "mild soap"),
        taxonomy.block: "misc",
    }
    return pa.Table.from_pylist(rows + [duplicate_row] * (n_rows // 6), schema)


def _make_product_row(
    taxonomy: Taxonomy, text_columns: list[str], is_labelled: bool, rng: random.Random
) -> dict:
    def sample_value(probability: float, edge_case: object, default: object) -> object:
        return edge_case if rng.random() < probability else default

    type_index = rng.randrange(len(PRODUCT_TYPES))

    def make_description() -> str | None:
        words = [
            PRODUCT_TYPES[type_index],
            *rng.choices(
                [*PRODUCT_ATTRIBUTES, "dried", "for", "500ml", "grn", "mld"],
                k=rng.randrange(4),
            ),
        ]
        rng.shuffle(words)
        return sample_value(
            0.15,
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice([str.upper, str.title, str])(" ".join(words)),
        )

    base_timestamp = datetime.datetime(2024, rng.choice([2, 3, 6, 7, 9, 12]), 1)
    return {
        "scan_cd": sample_value(0.25, HOT_KEY, rng.randrange(-20, 130)),
        "scan_desc": sample_value(
            0.3,
            rng.choice(["NEW ITEM", "NEW ITEM", "", None]),
            f"GRN {rng.randrange(90)}",
        ),
        **{column: make_description() for column in text_columns},
        taxonomy.leaf: sample_value(
            0.3, rng.choice([*LEAVES, None, None, None]), LEAVES[type_index]
        ),
        **{
            column: sample_value(
                0.2, rng.choice(["odd", None]), f"group {type_index % 2}"
            )
            for column in taxonomy.ancestors
        },
        taxonomy.block: sample_value(
            0.4,
            "misc",
            rng.choice([*BLOCKS, "only labelled" if is_labelled else "unknown"]),
        ),
        "updated_at": sample_value(
            0.1,
            None,
            base_timestamp
            + datetime.timedelta(seconds=rng.choice([0, 0, -1, 5, 20, 40, 70])),
        ),
    }
