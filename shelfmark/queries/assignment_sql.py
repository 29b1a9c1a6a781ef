"""What the queries in :mod:`shelfmark.queries.assignment` return, as SQL."""

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    COMPONENTS,
    ROUNDED_SCORE,
    PATH_TIE_BREAKERS,
    RECURRENT_VECTORS,
    assignment_ctes,
    best,
    join_vectors,
    pairs,
    products,
    stored_path,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM, Taxonomy

_NEIGHBOURS = f"""{best(per="scan_cd, scan_cd_matched")},
neighbours AS (
    SELECT *, (row_number() OVER (PARTITION BY scan_cd ORDER BY {ROUNDED_SCORE} DESC, scan_cd_matched))::INT AS match_rank
    FROM best QUALIFY match_rank <= 5
)"""

_UNMATCHED = f"""
unmatched AS (SELECT * FROM unlabelled WHERE scan_cd NOT IN (SELECT scan_cd FROM pairs WHERE {ROUNDED_SCORE} >= 0.9))"""

BEST_CATEGORY = f"""{assignment_ctes(MCH, best(PATH_TIE_BREAKERS))}
SELECT scan_cd, scan_cd_matched, {stored_path(MCH, "_matched")}, similarity_score FROM best"""

ASSIGNMENT_STATUS = f"""{assignment_ctes(SDM, best())}
SELECT scan_cd,
       CASE WHEN {ROUNDED_SCORE} >= 0.9 THEN 'assigned'
            WHEN similarity_score IS NOT NULL THEN 'below_threshold'
            WHEN scan_cd NOT IN (SELECT scan_cd FROM {join_vectors("unlabelled")}) THEN 'no_vector'
            WHEN scan_cd NOT IN (SELECT scan_cd FROM {join_vectors("unlabelled")} WHERE block IS NOT NULL) THEN 'no_block'
            ELSE 'unknown_block' END AS status,
       CASE WHEN {ROUNDED_SCORE} >= 0.9 THEN leaf_matched END AS category_l4_sdmfl, similarity_score
FROM (SELECT DISTINCT scan_cd FROM unlabelled) LEFT JOIN best USING (scan_cd)"""

SPREAD_BY_DESCRIPTION = f"""{with_ctes(products(MCH), AVERAGED_VECTORS, pairs("pred"), best(per="scan_desc"))}
SELECT u.scan_cd, u.scan_desc, b.scan_cd AS query_scan_cd, leaf_matched AS category_l3_mch0, similarity_score,
       coalesce(bool_or(u.block = b.block), false) AS same_block
FROM unlabelled u JOIN best b ON u.scan_desc = b.scan_desc GROUP BY ALL"""

TOP_K_MATCHES = f"""{assignment_ctes(SDM, _NEIGHBOURS)}
SELECT scan_cd, match_rank, scan_cd_matched, leaf_matched AS category_l4_sdmfl, similarity_score FROM neighbours"""

NEIGHBOUR_VOTE = f"""{assignment_ctes(MCH, _NEIGHBOURS)}
SELECT scan_cd, leaf_matched AS category_l3_mch0, count(*)::INT AS n_votes,
       (sum(count(*)) OVER (PARTITION BY scan_cd))::INT AS n_voters
FROM neighbours GROUP BY scan_cd, leaf_matched
QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY count(*) DESC, min(match_rank)) = 1"""


def _matches_at_threshold_sql(desc_type: str) -> str:
    ctes = with_ctes(products(SDM, desc_type), AVERAGED_VECTORS, pairs(), best())
    return f"({ctes} SELECT scan_cd, leaf_matched AS leaf, similarity_score FROM best WHERE {ROUNDED_SCORE} >= 0.9)"


FALLBACK_ASSIGNMENT = f"""
WITH sizes AS (
    SELECT category_l3_mch0, category_l4_sdmfl AS leaf, count(DISTINCT scan_cd) AS n
    FROM sdm_train_test_nlp WHERE category_l4_sdmfl IS NOT NULL GROUP BY ALL
)
SELECT scan_cd, ['partial', 'full', 'block', 'none'][step] AS decided_by, leaf AS category_l4_sdmfl, similarity_score
FROM (
    SELECT *, 1 AS step FROM {_matches_at_threshold_sql("partial")}
    UNION ALL BY NAME SELECT *, 2 AS step FROM {_matches_at_threshold_sql("full")}
    UNION ALL BY NAME SELECT scan_cd, leaf, n, 3 AS step FROM sdm_predictionset_nlp JOIN sizes USING (category_l3_mch0)
    UNION ALL BY NAME SELECT scan_cd, 4 AS step FROM sdm_predictionset_nlp
) QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY step, n DESC, leaf) = 1"""

_FAMILIES = """
families AS (
    SELECT category_l3_mch0 AS member, category_l2_mch1 AS family FROM mch_train_test_nlp
    WHERE category_l2_mch1 IS NOT NULL GROUP BY member, family
    QUALIFY row_number() OVER (PARTITION BY member ORDER BY count(*) DESC, family) = 1
), waiting AS (SELECT * REPLACE (family AS block) FROM unmatched JOIN families ON member = block),
siblings AS (SELECT * REPLACE (family AS block) FROM filed JOIN families ON member = block)"""

PARENT_BLOCK_MATCH = f"""
{assignment_ctes(SDM, _UNMATCHED, _FAMILIES, pairs("waiting", "siblings", "wider"), best(source="wider"))}
SELECT scan_cd, scan_cd_matched, leaf_matched AS category_l4_sdmfl, similarity_score FROM best WHERE {ROUNDED_SCORE} >= 0.9"""

ASSIGNMENT_ROLLUP = f"""{assignment_ctes(SDM, best(PATH_TIE_BREAKERS))},
assigned AS (SELECT {stored_path(SDM, "_matched")}, similarity_score FROM best WHERE {ROUNDED_SCORE} >= 0.9)
SELECT (4 - bit_count(grouping(category_sdmdept, category_sdmcky, category_sdmcat, category_l4_sdmfl)))::INT
           AS path_depth,
       category_sdmdept, category_sdmcky, category_sdmcat, category_l4_sdmfl,
       count(*) AS n_products, avg(similarity_score) AS mean_score
FROM assigned GROUP BY ROLLUP (category_sdmdept, category_sdmcky, category_sdmcat, category_l4_sdmfl)
HAVING count(*) > 0"""

CATEGORY_SHORTLIST = f"""{assignment_ctes(MCH)},
leaves AS (
    SELECT scan_cd, leaf_matched AS leaf, max(similarity_score) AS best_score,
           count(DISTINCT scan_cd_matched) FILTER ({ROUNDED_SCORE} >= 0.9) AS n_close
    FROM pairs GROUP BY ALL
)
SELECT scan_cd,
       (row_number() OVER (PARTITION BY scan_cd ORDER BY round(best_score, 9) DESC, n_close DESC, leaf))::INT
           AS leaf_rank,
       leaf AS category_l3_mch0, best_score, n_close
FROM leaves QUALIFY leaf_rank <= 3"""

REVIEW_QUEUE = f"""{assignment_ctes(SDM)},
leaves AS (
    SELECT scan_cd, leaf_matched AS leaf, max(similarity_score) AS score,
           row_number() OVER (PARTITION BY scan_cd ORDER BY max({ROUNDED_SCORE}) DESC, leaf_matched) AS place
    FROM pairs GROUP BY scan_cd, leaf_matched
)
SELECT a.scan_cd, a.leaf AS first_leaf, a.score AS first_score, b.leaf AS second_leaf, b.score AS second_score
FROM leaves a JOIN leaves b ON a.scan_cd = b.scan_cd AND a.place = 1 AND b.place = 2
WHERE round(a.score, 9) >= 0.9 AND round(a.score - b.score, 9) <= 0.02"""

MATCH_EXPLANATION = f"""{assignment_ctes(MCH, best("leaf_matched, text, text_matched"))}
SELECT scan_cd, lemma, scan_cd_matched,
       sum(coalesce(list_dot_product(embedding::DOUBLE[], other.features)
                    / nullif(own.n * sqrt(list_dot_product(own.mean, own.mean)), 0), 0)) AS contribution
FROM best
JOIN vectors own ON own.text_id = md5(text)
JOIN vectors other ON other.text_id = md5(text_matched)
JOIN words ON words.text_id = md5(text)
GROUP BY ALL"""

REVIEW_GROUPS = f"""{assignment_ctes(MCH, _UNMATCHED)},
open_rows AS {join_vectors("unmatched")},
nodes AS (SELECT DISTINCT scan_cd AS node FROM open_rows),
edges AS (
    SELECT x.scan_cd AS a, y.scan_cd AS b FROM open_rows x JOIN open_rows y USING (block)
    WHERE round(list_dot_product(x.features, y.features), 9) >= 0.9
), {COMPONENTS}
SELECT node AS scan_cd, component AS group_scan_cd, component_size AS group_size FROM components"""


def _resolved_paths_sql(
    taxonomy: Taxonomy, other: Taxonomy, vector_ctes: str, threshold: float
) -> str:
    other_sql = " UNION ALL ".join(
        f"SELECT scan_cd, {other.block}, updated_at FROM {t}"
        for t in other.product_tables
    )
    return f"""{with_ctes(products(taxonomy), vector_ctes, pairs(), best())},
claims AS (
    SELECT scan_cd, 1 AS trust, 'filed' AS origin, updated_at, leaf FROM filed
    UNION ALL SELECT scan_cd, 2, 'block', updated_at, {other.block} FROM ({other_sql}) WHERE {other.block} <> ''
    UNION ALL SELECT scan_cd, 3, 'matched', NULL, leaf_matched FROM best WHERE {ROUNDED_SCORE} >= {threshold}
    UNION ALL SELECT scan_cd, 4, 'none', NULL, NULL
    FROM (FROM labelled UNION ALL BY NAME FROM unlabelled UNION ALL BY NAME ({other_sql}))
), paths AS (
    SELECT leaf, parent, grandparent, root FROM filed GROUP BY leaf, parent, grandparent, root
    QUALIFY row_number() OVER (PARTITION BY leaf ORDER BY count(*) DESC, parent, grandparent, root) = 1
)
SELECT scan_cd, {stored_path(taxonomy)}, origin AS {taxonomy.name}_origin FROM claims LEFT JOIN paths USING (leaf)
QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY trust, updated_at DESC NULLS LAST, leaf) = 1"""


PRODUCT_MASTER = f"""
SELECT * FROM ({_resolved_paths_sql(MCH, SDM, AVERAGED_VECTORS, -1)})
JOIN ({_resolved_paths_sql(SDM, MCH, RECURRENT_VECTORS, 0.9)}) USING (scan_cd)"""
