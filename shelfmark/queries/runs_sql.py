"""What the queries in :mod:`shelfmark.queries.runs` return, as SQL."""

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    ROUNDED_SCORE,
    RECURRENT_VECTORS,
    best,
    sample_predicate,
    join_vectors,
    pairs,
    products,
    stored_path,
    union_all,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM, Taxonomy


def _published_candidates_sql(
    taxonomy: Taxonomy,
    vector_ctes: str,
    threshold: float,
    desc_type: str = "partial",
    where: str = "true",
) -> str:
    return f"""{with_ctes(products(taxonomy, desc_type, where), vector_ctes, pairs("pred", "labelled"))}
SELECT scan_cd, scan_desc, scan_cd_matched, {stored_path(taxonomy, "_matched")}, similarity_score
FROM pairs WHERE {ROUNDED_SCORE} >= {threshold}"""


def _run_log_sql(
    taxonomy: Taxonomy, embed_type: str, vector_ctes: str, threshold: float
) -> str:
    return f"""{with_ctes(products(taxonomy), vector_ctes, pairs("test", "train"), best("leaf_matched, leaf"))}
SELECT '{taxonomy.name}' AS run_model_type, 'partial' AS desc_type, '{embed_type}' AS embed_type,
       avg(coalesce(leaf = leaf_matched, false)::INT)::FLOAT AS test_auc, '2025-01-15' AS refresh_date
FROM best WHERE {ROUNDED_SCORE} >= {threshold}"""


def _artefact_counts_sql(refresh_date: str, where: str = "true") -> str:
    artefact_relations = {
        **{name: name for name in ("train", "train_sup", "test", "pred")},
        "metrics": "(SELECT 1)",
        "candidates_snapshot": "pairs",
        "candidates_table": "pairs",
    }
    return with_ctes(
        products(MCH, where=where), AVERAGED_VECTORS, pairs("pred", "labelled")
    ) + union_all(
        f"SELECT '{artefact}' AS artefact, '{refresh_date}' AS refresh_date, count(*) AS n_rows FROM {relation}"
        for artefact, relation in artefact_relations.items()
    )


def _proposals_sql(where: str = "true") -> str:
    best_cte = best(
        source="(FROM pairs WHERE scan_desc IS NOT NULL AND leaf_matched IS NOT NULL)",
        per="scan_desc",
    )
    return f"""{with_ctes(products(MCH, where=where), AVERAGED_VECTORS, pairs("pred", "labelled"), best_cte)}
SELECT scan_desc, leaf_matched AS leaf, similarity_score FROM best"""


MCH_REFRESH = _published_candidates_sql(MCH, AVERAGED_VECTORS, -1)
SDM_REFRESH = _published_candidates_sql(SDM, RECURRENT_VECTORS, 0.9)
SDM_PUBLISH_FULL_TEXT = _published_candidates_sql(SDM, AVERAGED_VECTORS, 0.9, "full")
REFRESH_ROLLBACK = _published_candidates_sql(
    MCH, AVERAGED_VECTORS, -1, where="updated_at < '2024-07-01'"
)
MCH_EVALUATE_ONLY = _run_log_sql(MCH, "word", AVERAGED_VECTORS, -1)
SDM_EVALUATE_ONLY = _run_log_sql(SDM, "elmo", RECURRENT_VECTORS, 0.9)

REFRESH_RESTART = f"SELECT artefact, n_rows FROM ({_artefact_counts_sql('2025-01-15')})"

_EARLY_ARTEFACTS = _artefact_counts_sql("2024-07-01", "updated_at < '2024-07-01'")
REFRESH_SUCCESSIVE_DATES = union_all(
    [
        f"SELECT * FROM ({_EARLY_ARTEFACTS}) WHERE artefact <> 'candidates_table'",
        _artefact_counts_sql("2025-01-15"),
    ]
)

SNAPSHOT_SETS = f"""{with_ctes(products(SDM))}
SELECT set_name, scan_cd, scan_desc, {stored_path(SDM)}, block AS category_l3_mch0, text AS partial_desc FROM (
    SELECT 'train' AS set_name, * FROM train
    UNION ALL BY NAME SELECT 'train_sup' AS set_name, * FROM train_sup
    UNION ALL BY NAME SELECT 'test' AS set_name, * FROM test
    UNION ALL BY NAME SELECT 'pred' AS set_name, * FROM pred
)"""

EMBEDDED_SETS = f"""{with_ctes(products(MCH), AVERAGED_VECTORS)}
SELECT set_name, scan_cd, scan_desc, block AS sdm_fl_desc, {stored_path(MCH)}, features FROM (
    SELECT 'train' AS set_name, * EXCLUDE (scan_desc) FROM {join_vectors("train")}
    UNION ALL BY NAME SELECT 'train_sup' AS set_name, * EXCLUDE (scan_desc) FROM {join_vectors("train_sup")}
    UNION ALL BY NAME SELECT 'test' AS set_name, scan_cd, block, leaf, features FROM {join_vectors("test")}
    UNION ALL BY NAME SELECT 'pred' AS set_name, * FROM {join_vectors("pred")}
)"""

SAVED_MODEL_VECTORS = f"""{with_ctes(products(MCH), AVERAGED_VECTORS)}
SELECT DISTINCT scan_cd, text AS partial_desc, features FROM {join_vectors("unlabelled")}"""

LABEL_COUNTS = """
SELECT category_l4_sdmfl, count(*) AS n_rows, 0.9::DOUBLE AS fraction,
       row_number() OVER (ORDER BY count(*) DESC, category_l4_sdmfl) AS frequency_rank
FROM sdm_train_test_nlp WHERE category_l4_sdmfl IS NOT NULL GROUP BY category_l4_sdmfl"""

STRATIFIED_SPLIT = f"""{with_ctes(products(MCH))}
SELECT scan_cd, leaf AS category_l3_mch0,
       CASE WHEN leaf IS NOT NULL AND {sample_predicate()} THEN 'train'
            WHEN scan_cd IN (SELECT scan_cd FROM train) THEN 'unused' ELSE 'test' END AS set_name
FROM labelled"""

QUERY_SET = f"""{with_ctes(products(SDM))}
SELECT scan_cd, scan_desc, text AS partial_desc, block AS category_l3_mch0 FROM pred"""

SPLIT_BALANCE = f"""{with_ctes(products(MCH))}
SELECT leaf AS category_l3_mch0, count(DISTINCT scan_cd) FILTER {sample_predicate()} AS n_train,
       count(DISTINCT scan_cd) - n_train AS n_test, n_train / count(DISTINCT scan_cd) AS train_share
FROM filed GROUP BY leaf"""

REFRESH_CHANGES = f"""
SELECT scan_desc, b.leaf AS category_l3_mch0, b.similarity_score, a.leaf AS previous_leaf,
       a.similarity_score AS previous_score,
       CASE WHEN a.leaf IS NULL THEN 'added' WHEN b.leaf IS NULL THEN 'dropped' ELSE 'moved' END AS change
FROM ({_proposals_sql("updated_at < '2024-07-01'")}) a FULL JOIN ({_proposals_sql()}) b USING (scan_desc)
WHERE a.leaf IS DISTINCT FROM b.leaf"""
