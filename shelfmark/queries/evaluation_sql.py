"""What the queries in :mod:`shelfmark.queries.evaluation` return, as SQL."""

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    ROUNDED_SCORE,
    PATH_TIE_BREAKERS,
    best,
    sample_predicate,
    evaluation_ctes,
    pairs,
    products,
    hash_decile,
    union_all,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM, TAXONOMIES

_ACCURACY = """count(similarity_score) AS n_covered, count(*) FILTER (leaf = leaf_matched) AS n_correct,
       n_correct / nullif(n_covered, 0) AS accuracy"""

HOLDOUT_PAIRS = f"""{evaluation_ctes(SDM)}
SELECT scan_cd, scan_cd_matched, leaf AS label_sdm, leaf_matched AS pred_sdm, similarity_score
FROM pairs WHERE {ROUNDED_SCORE} >= 0.9"""

HOLDOUT_BEST_MATCH = f"""{evaluation_ctes(MCH)}
SELECT scan_cd, scan_cd_matched, leaf AS label_mch, leaf_matched AS pred_mch, similarity_score,
       coalesce(leaf = leaf_matched, false) AS is_correct
FROM best"""

THRESHOLD_SWEEP = f"""{evaluation_ctes(SDM)}
SELECT threshold_pct, n_test, n_covered, n_correct, n_covered / nullif(n_test, 0) AS coverage, accuracy FROM (
    SELECT pct::INT AS threshold_pct, (SELECT count(DISTINCT scan_cd) FROM test) AS n_test, {_ACCURACY}
    FROM range(50, 101) t(pct) LEFT JOIN best ON {ROUNDED_SCORE} >= pct / 100 GROUP BY pct
)"""

THRESHOLD_BY_DEPARTMENT = f"""{evaluation_ctes(SDM, ties="leaf_matched, leaf, root_matched")},
judged AS (SELECT *, root_matched AS department FROM best WHERE leaf IS NOT NULL),
safe AS (
    SELECT department, pct::INT AS threshold_pct, {_ACCURACY}
    FROM range(50, 101) t(pct) JOIN judged ON {ROUNDED_SCORE} >= pct / 100
    GROUP BY department, pct HAVING n_covered >= 10 AND 10 * n_correct >= 9 * n_covered
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY pct) = 1
)
SELECT d.department AS category_sdmdept, n_matches, threshold_pct, n_covered, n_correct
FROM (SELECT department, count(*) AS n_matches FROM judged GROUP BY department) d
LEFT JOIN safe ON safe.department IS NOT DISTINCT FROM d.department"""

ACCURACY_BY_LEVEL = evaluation_ctes(
    MCH, ties=f"{PATH_TIE_BREAKERS}, leaf, parent, grandparent, root"
) + union_all(
    f"""SELECT '{stored_name}' AS level_name, count({level}) AS n_judged,
       count(*) FILTER ({level} = {level}_matched) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy
FROM best""" for level, stored_name in MCH.levels.items()
)

_WORDING = r"regexp_extract_all(lower(text), '\p{L}+') AS wording"
ACCURACY_BY_NOVELTY = f"""{evaluation_ctes(SDM)},
twins AS (
    SELECT scan_cd FROM (SELECT scan_cd, block, {_WORDING} FROM train_sup)
    JOIN (SELECT block, {_WORDING} FROM train) USING (block, wording) WHERE len(wording) > 0
), tested AS (SELECT DISTINCT scan_cd, scan_cd IN (SELECT scan_cd FROM twins) AS has_twin FROM test)
SELECT has_twin, count(scan_cd) AS n_test, {_ACCURACY}
FROM (VALUES (false), (true)) t(has_twin) LEFT JOIN tested USING (has_twin) LEFT JOIN best USING (scan_cd)
GROUP BY has_twin"""

LEAF_PRECISION_RECALL = f"""{evaluation_ctes(MCH)},
judged AS (SELECT * FROM best WHERE leaf IS NOT NULL)
SELECT name AS category_l3_mch0, count(*) FILTER (leaf = name) AS n_actual,
       count(*) FILTER (leaf_matched = name) AS n_predicted, count(*) FILTER (leaf = leaf_matched) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS leaf_precision, n_correct / nullif(n_actual, 0) AS leaf_recall,
       2 * n_correct / (n_actual + n_predicted) AS f1
FROM (SELECT leaf AS name FROM judged UNION SELECT leaf_matched FROM judged)
JOIN judged ON name IN (leaf, leaf_matched) GROUP BY name"""

LEAF_CONFUSIONS = f"""{evaluation_ctes(SDM)}
SELECT leaf AS label_sdm, leaf_matched AS pred_sdm, count(*) AS n_products, count(*) / max(n_judged) AS label_share,
       avg(similarity_score) AS mean_score, min(scan_cd) AS example_scan_cd
FROM (SELECT *, count(*) OVER (PARTITION BY leaf) AS n_judged FROM best)
WHERE leaf <> leaf_matched GROUP BY leaf, leaf_matched"""

SCORE_ROC_AUC = union_all(f"""{evaluation_ctes(taxonomy)},
right_ones AS (SELECT {ROUNDED_SCORE} AS r FROM best WHERE leaf = leaf_matched),
wrong_ones AS (SELECT {ROUNDED_SCORE} AS w FROM best WHERE leaf <> leaf_matched)
SELECT '{taxonomy.name}' AS taxonomy, count(*) AS n_right, (SELECT count(*) FROM wrong_ones) AS n_wrong,
       avg((SELECT avg((sign(r - w) + 1) / 2) FROM wrong_ones)) AS roc_auc
FROM right_ones""" for taxonomy in TAXONOMIES)

BLOCKING_QUALITY = union_all(f"""{with_ctes(products(taxonomy))},
tested AS (
    SELECT (SELECT count(*) FROM train WHERE train.block = t.block) AS partners,
           EXISTS (FROM train WHERE train.block = t.block AND train.leaf = t.leaf) AS reachable,
           t.leaf = (SELECT leaf FROM train WHERE train.block = t.block
                     GROUP BY leaf ORDER BY count(*) DESC, leaf LIMIT 1) AS majority_right
    FROM filed t WHERE NOT {sample_predicate()}
)
SELECT '{taxonomy.name}' AS taxonomy, count(*) AS n_test, count(*) FILTER (partners > 0) AS n_block_known,
       count(*) FILTER (reachable) AS n_reachable, count(*) FILTER (majority_right) AS n_majority_right,
       coalesce(sum(partners), 0)::BIGINT AS n_pairs,
       coalesce(sum(partners), 0) / nullif(count(*) * (SELECT count(*) FROM train), 0) AS pair_share
FROM tested""" for taxonomy in TAXONOMIES)

_FOLDS = f"tested AS (SELECT * REPLACE (test_text AS text), {hash_decile()} AS fold FROM filed)"
_CROSS_FOLD_PAIRS = (
    f"(SELECT * FROM pairs WHERE fold <> {hash_decile('scan_cd_matched')})"
)
CROSS_VALIDATION = f"""
{with_ctes(products(MCH), AVERAGED_VECTORS, _FOLDS, pairs("tested"), best("leaf_matched, leaf", _CROSS_FOLD_PAIRS))}
SELECT f::INT AS fold, (SELECT count(DISTINCT scan_cd) FROM tested WHERE tested.fold = f) AS n_test, {_ACCURACY}
FROM range(10) t(f) LEFT JOIN best ON best.fold = f GROUP BY f"""

_PAIRS_BY_TRAIN_SIZE = f"(SELECT * FROM pairs JOIN range(1, 10) t(size) ON {hash_decile('scan_cd_matched')} < size WHERE {ROUNDED_SCORE} >= 0.9)"
LEARNING_CURVE = f"""{evaluation_ctes(SDM, best("leaf_matched, leaf", _PAIRS_BY_TRAIN_SIZE, "scan_cd, size", "best_by_size"))}
SELECT (10 * s)::INT AS train_pct, (SELECT count(DISTINCT scan_cd) FROM train WHERE {hash_decile()} < s) AS n_train,
       {_ACCURACY}
FROM range(1, 10) t(s) LEFT JOIN best_by_size ON size = s GROUP BY s"""
