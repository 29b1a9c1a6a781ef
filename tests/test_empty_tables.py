"""Tests that queries on an empty catalogue return empty results or zero counts without raising."""

import pytest

from shelfmark.queries.index import discover_queries

# Expected row counts on empty input for queries that fit models, iterate, persist results or report on fixed groups.
EMPTY_INPUT_ROW_COUNTS = {
    "accuracy_by_level": 4,
    "accuracy_interval": 1,
    "approx_backlog_size": 1,
    "assignment_rollup": 0,
    "assignment_upsert": 0,
    "blocking_quality": 2,
    "candidate_reranker": 0,
    "catalogue_word_vectors": 0,
    "cross_validation": 10,
    "department_classifier": 0,
    "encoder_fine_tuning": 2,
    "input_audit": 4,
    "learning_curve": 9,
    "metrics_backfill": 4,
    "product_master": 0,
    "refresh_rollback": 0,
    "review_groups": 0,
    "score_roc_auc": 2,
    "sdm_evaluate_only": 1,
    "sdm_publish_full_text": 0,
    "self_training": 0,
    "settings_comparison": 12,
    "tfidf_match": 0,
    "threshold_sweep": 51,
    "unmatched_clusters": 0,
    "vector_projection": 0,
}


@pytest.mark.parametrize(("name", "n_rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_counts_are_zero_and_ratios_are_null(spark, empty_folder, name, n_rows):
    result_df = discover_queries()[name](spark, empty_folder)
    rows = result_df.collect()
    assert len(rows) == n_rows
    for column, data_type in result_df.dtypes:
        if data_type in ("float", "double"):
            assert all(row[column] is None for row in rows)
        elif column.startswith("n_") and column != "n_null_leaf":
            assert all(row[column] == 0 for row in rows)
