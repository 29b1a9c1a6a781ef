"""What the queries in :mod:`shelfmark.queries.maintenance` return, as SQL."""

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    ROUNDED_SCORE,
    assignment_ctes,
    best,
    evaluation_ctes,
    pairs,
    products,
    union_all,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM

_EARLY_PAIRS = "(SELECT * FROM pairs WHERE updated_at < '2024-07-01' AND updated_at_matched < '2024-07-01')"
ASSIGNMENT_UPSERT = f"""{assignment_ctes(MCH, best(), best(source=_EARLY_PAIRS, name="early"))}
SELECT scan_cd, best.leaf_matched AS category_l3_mch0,
       if(early.leaf_matched = best.leaf_matched, early.similarity_score, best.similarity_score) AS similarity_score,
       if(early.leaf_matched = best.leaf_matched, '2024-07-01', '2025-01-15') AS assigned_on,
       nullif(early.leaf_matched, best.leaf_matched) AS previous_leaf
FROM best LEFT JOIN early USING (scan_cd)"""

_CURRENT = """
current_unlabelled AS (
    SELECT * FROM unlabelled
    QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY updated_at DESC NULLS LAST, block, text) = 1
), current_labelled AS (
    SELECT * FROM labelled
    QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY updated_at DESC NULLS LAST, block, text, leaf) = 1
)"""
INCREMENTAL_CANDIDATES = f"""
{with_ctes(products(SDM), AVERAGED_VECTORS, _CURRENT, pairs("current_unlabelled", "current_labelled"))}
SELECT scan_cd, scan_cd_matched, leaf_matched AS category_l4_sdmfl, similarity_score,
       coalesce(greatest(updated_at, updated_at_matched) < '2024-12-01', true) AS carried_over
FROM pairs WHERE leaf_matched IS NOT NULL AND {ROUNDED_SCORE} >= 0.9"""


def _run_log_sql(day: str) -> str:
    cutoff_predicate = f"updated_at < '{day}'"
    return f"""{evaluation_ctes(MCH, where=cutoff_predicate)}
SELECT 'mch' AS run_model_type, 'partial' AS desc_type, 'word' AS embed_type,
       avg(coalesce(leaf = leaf_matched, false)::INT)::FLOAT AS test_auc, '{day}' AS refresh_date
FROM best"""


METRICS_BACKFILL = union_all(
    map(_run_log_sql, ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01"))
)
