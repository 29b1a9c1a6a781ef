"""What the queries in :mod:`shelfmark.queries.catalogue` return, as SQL."""

from itertools import permutations

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    COMPONENTS,
    ROUNDED_SCORE,
    join_vectors,
    mean_vectors,
    pairs,
    products,
    union_all,
    l2_normalise,
    with_ctes,
)
from shelfmark.taxonomy import SDM, TAXONOMIES, Taxonomy


def _audit_sql(taxonomy: Taxonomy, table: str, other_table: str) -> str:
    n_null_leaf = (
        f"count(*) - count({taxonomy.leaf})"
        if table == taxonomy.labelled_table
        else "NULL::BIGINT"
    )
    return rf"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT scan_cd) AS n_products,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated,
       {n_null_leaf} AS n_null_leaf, count(*) - count({taxonomy.block}) AS n_null_block,
       count(*) FILTER (NOT regexp_matches(coalesce(partial_desc, ''), '\p{{L}}')) AS n_no_text,
       count(*) FILTER (scan_cd IN (SELECT scan_cd FROM {other_table})) AS n_in_both
FROM {table}"""


INPUT_AUDIT = union_all(
    _audit_sql(taxonomy, *tables)
    for taxonomy in TAXONOMIES
    for tables in permutations(taxonomy.product_tables)
)

BLOCK_WORKLOAD = f"""{with_ctes(products(SDM))},
counts AS (
    SELECT name AS category_l3_mch0,
           (SELECT count(*) FROM labelled WHERE block = name) AS n_labelled,
           (SELECT count(*) FROM train WHERE block = name) AS n_train,
           (SELECT count(*) FROM test WHERE block = name) AS n_test,
           (SELECT count(*) FROM unlabelled WHERE block = name) AS n_unlabelled,
           (SELECT count(*) FROM pred WHERE block = name) AS n_queries
    FROM (SELECT block AS name FROM labelled UNION SELECT block FROM unlabelled) WHERE name IS NOT NULL
)
SELECT *, n_test * n_train AS evaluation_pairs, n_queries * n_labelled AS scoring_pairs,
       n_queries * n_labelled / nullif(sum(n_queries * n_labelled) OVER (), 0) AS scoring_share
FROM counts"""

AMBIGUOUS_DESCRIPTIONS = f"""{with_ctes(products(SDM))}
SELECT scan_desc, n_products, n_leaves, leaf AS top_leaf, n_top
FROM (SELECT scan_desc, count(DISTINCT scan_cd) AS n_products, count(DISTINCT leaf) AS n_leaves FROM filed GROUP BY 1)
JOIN (SELECT scan_desc, leaf, count(DISTINCT scan_cd) AS n_top FROM filed GROUP BY 1, 2) USING (scan_desc)
WHERE n_products > 1 AND n_leaves > 1
QUALIFY row_number() OVER (PARTITION BY scan_desc ORDER BY n_top DESC, leaf) = 1"""

CATEGORY_HISTORY = """
WITH versions AS (
    SELECT scan_cd, updated_at, min(category_l3_mch0) AS leaf FROM mch_train_test_nlp
    WHERE category_l3_mch0 IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, lag(leaf) OVER (PARTITION BY scan_cd ORDER BY updated_at) AS previous_leaf FROM versions
    QUALIFY previous_leaf IS DISTINCT FROM leaf
)
SELECT scan_cd, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY scan_cd ORDER BY updated_at) AS valid_to,
       leaf AS category_l3_mch0, previous_leaf
FROM moves"""

CROSS_TABLE_MISMATCHES = """
WITH mch AS (
    SELECT scan_cd, category_l3_mch0 AS mch_leaf, sdm_fl_desc AS mch_block FROM mch_train_test_nlp
    QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY updated_at DESC NULLS LAST, mch_leaf, mch_block) = 1
), sdm AS (
    SELECT scan_cd, category_l4_sdmfl AS sdm_leaf, category_l3_mch0 AS sdm_block FROM sdm_train_test_nlp
    QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY updated_at DESC NULLS LAST, sdm_leaf, sdm_block) = 1
)
SELECT * FROM mch JOIN sdm USING (scan_cd) WHERE mch_leaf <> sdm_block OR sdm_leaf <> mch_block"""

HIERARCHY_CONFLICTS = union_all(
    f"""
SELECT '{taxonomy.name}' AS taxonomy, '{child}' AS child_level, {child} AS child_name, {parent} AS parent_name,
       count(DISTINCT scan_cd) AS n_products,
       row_number() OVER (PARTITION BY {child} ORDER BY count(DISTINCT scan_cd) DESC, {parent}) = 1 AS is_main
FROM {taxonomy.labelled_table} WHERE {child} IS NOT NULL AND {parent} IS NOT NULL
GROUP BY {child}, {parent} QUALIFY count(*) OVER (PARTITION BY {child}) > 1"""
    for taxonomy in TAXONOMIES
    for child, parent in zip(taxonomy.levels.values(), taxonomy.ancestors)
)

_PAIRINGS = """
pairings AS (
    SELECT scan_cd, category_l3_mch0 AS mch_leaf, sdm_fl_desc AS sdm_leaf FROM mch_train_test_nlp
    UNION SELECT scan_cd, category_l3_mch0, category_l4_sdmfl FROM sdm_train_test_nlp
), shared AS (
    SELECT mch_leaf, sdm_leaf, count(*) AS n_products FROM pairings
    WHERE mch_leaf IS NOT NULL AND sdm_leaf IS NOT NULL GROUP BY ALL
)"""

TAXONOMY_CROSSWALK = f"""{with_ctes(_PAIRINGS)}
SELECT *, n_products / sum(n_products) OVER (PARTITION BY mch_leaf) AS share_of_mch,
       n_products / sum(n_products) OVER (PARTITION BY sdm_leaf) AS share_of_sdm
FROM shared"""

TAXONOMY_COMPONENTS = f"""{with_ctes(_PAIRINGS)},
nodes AS (
    SELECT DISTINCT node FROM (SELECT unnest(['mch:' || mch_leaf, 'sdm:' || sdm_leaf]) AS node FROM pairings)
    WHERE node IS NOT NULL
), links AS (SELECT 'mch:' || mch_leaf AS a, 'sdm:' || sdm_leaf AS b FROM shared WHERE n_products >= 2),
edges AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links), {COMPONENTS}
SELECT node[:3] AS taxonomy, node[5:] AS leaf_name, component AS component_name, component_size AS n_leaves
FROM components"""

MISFILED_PRODUCTS = f"""{with_ctes(products(SDM), AVERAGED_VECTORS, pairs("filed"))},
support AS (
    SELECT scan_cd, leaf, leaf_matched, count(DISTINCT scan_cd_matched) AS n FROM pairs
    WHERE scan_cd <> scan_cd_matched AND {ROUNDED_SCORE} >= 0.9 GROUP BY ALL
)
SELECT scan_cd, leaf AS category_l4_sdmfl, first(leaf_matched ORDER BY n DESC, leaf_matched) AS suggested_leaf,
       max(n) AS n_suggested, coalesce(max(n) FILTER (leaf = leaf_matched), 0) AS n_own
FROM support GROUP BY scan_cd, leaf HAVING n_suggested >= 2 AND n_suggested > n_own"""

_MEMBERS = join_vectors("(SELECT DISTINCT scan_cd, leaf, text FROM filed)")
OVERLAPPING_LEAVES = f"""{with_ctes(products(SDM), AVERAGED_VECTORS)},
centres AS (SELECT leaf, {l2_normalise("mean")} AS centre FROM {mean_vectors(_MEMBERS, "leaf", "features")}),
placed AS (SELECT * FROM (SELECT DISTINCT block, leaf FROM {join_vectors("filed")}) JOIN centres USING (leaf))
SELECT a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS n_shared_blocks,
       max(list_dot_product(a.centre, b.centre)) AS similarity_score
FROM placed a JOIN placed b ON a.block = b.block AND a.leaf < b.leaf GROUP BY ALL HAVING {ROUNDED_SCORE} >= 0.8"""
