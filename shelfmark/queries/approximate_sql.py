"""The exact answers that the queries in :mod:`shelfmark.queries.approximate` come close to, as SQL."""

from shelfmark.queries.shared_sql import assignment_ctes, pairs
from shelfmark.taxonomy import MCH, SDM

SAME_BLOCK_PAIRS = f"""{assignment_ctes(SDM)}
SELECT block, scan_cd, scan_cd_matched, leaf_matched AS category_l4_sdmfl, similarity_score FROM pairs"""

_SINGLE_BLOCK = """
orphans AS (SELECT * REPLACE ('all' AS block) FROM unlabelled WHERE scan_cd NOT IN (SELECT scan_cd FROM pairs)),
everything AS (SELECT * REPLACE ('all' AS block) FROM filed)"""
ORPHAN_PAIRS = f"""{assignment_ctes(SDM, _SINGLE_BLOCK, pairs("orphans", "everything", "wider"))}
SELECT block, scan_cd, scan_cd_matched, leaf_matched AS category_l4_sdmfl, similarity_score FROM wider"""

PAIR_SCORES = f"{assignment_ctes(MCH)} SELECT root_matched AS category_l0_mch3, similarity_score FROM pairs"

BACKLOG_SIZE = """
SELECT category_l3_mch0, grouping(category_l3_mch0) = 1 AS is_total, count(*) AS n_rows,
       count(DISTINCT scan_cd) AS n_products, count(DISTINCT scan_desc) AS n_descriptions
FROM sdm_predictionset_nlp GROUP BY ROLLUP (category_l3_mch0)"""
