"""What the queries in :mod:`shelfmark.queries.text` return, as SQL."""

from shelfmark.queries import shared_sql
from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    LEMMAS,
    WORDS,
    join_vectors,
    mean_vectors,
    products,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM

DESCRIPTION_TOKENS = f"""{with_ctes(products(MCH, "full"), LEMMAS)}
SELECT scan_cd, pos, token FROM unlabelled JOIN tokens ON text_id = md5(text)"""

DESCRIPTION_LEMMAS = f"""{with_ctes(products(MCH), LEMMAS)}
SELECT scan_cd, pos, token, lemma FROM labelled JOIN lemmas ON text_id = md5(text)"""

TOKEN_VECTORS = f"""{with_ctes(products(MCH), WORDS)}
SELECT scan_cd, pos, lemma, embedding FROM unlabelled JOIN words ON text_id = md5(text)"""

PRODUCT_VECTORS = f"""{with_ctes(products(SDM), AVERAGED_VECTORS)}
SELECT DISTINCT scan_cd, text AS partial_desc, features FROM {join_vectors("unlabelled")}"""

RECURRENT_VECTORS = f"""{with_ctes(products(SDM), shared_sql.RECURRENT_VECTORS)}
SELECT DISTINCT scan_cd, text AS partial_desc, features FROM {join_vectors("unlabelled")}"""

FULL_TEXT_VECTORS_L1 = f"""{with_ctes(products(MCH, "full"), AVERAGED_VECTORS)}
SELECT DISTINCT scan_cd, text AS full_desc, n::INT AS n_found, mean AS pooled,
       list_transform(mean, lambda x: coalesce(x / nullif(length, 0), 0)) AS features
FROM unlabelled
JOIN (SELECT *, list_sum(list_transform(mean, lambda x: abs(x))) AS length FROM vectors) ON text_id = md5(text)"""

_MEMBERS = join_vectors("(SELECT DISTINCT scan_cd, leaf, text FROM filed)")
LEAF_CENTROIDS = f"""{with_ctes(products(SDM), AVERAGED_VECTORS)}
SELECT leaf AS category_l4_sdmfl, n AS n_vectors, mean AS centroid, sqrt(list_dot_product(mean, mean)) AS cohesion
FROM {mean_vectors(_MEMBERS, "leaf", "features")}"""

VOCABULARY_GAPS = f"""
WITH all_rows AS (
    SELECT scan_cd, partial_desc AS text, false AS is_unlabelled FROM mch_train_test_nlp
    UNION ALL SELECT scan_cd, partial_desc, false FROM sdm_train_test_nlp
    UNION ALL SELECT scan_cd, partial_desc, true FROM mch_predictionset_nlp
    UNION ALL SELECT scan_cd, partial_desc, true FROM sdm_predictionset_nlp
), texts AS (SELECT DISTINCT text FROM all_rows), {LEMMAS}
SELECT lemma, count(*) AS n_occurrences, count(DISTINCT scan_cd) AS n_products,
       count(DISTINCT scan_cd) FILTER (is_unlabelled) AS n_unlabelled
FROM all_rows JOIN lemmas ON text_id = md5(text)
WHERE lemma NOT IN (SELECT token FROM word_vectors) GROUP BY lemma"""

VOCABULARY_DRIFT = f"""{with_ctes(products(SDM), LEMMAS)},
dated AS (
    SELECT date_trunc('month', updated_at)::DATE AS month, lemma, lemma NOT IN (SELECT token FROM word_vectors) AS gap
    FROM unlabelled JOIN lemmas ON text_id = md5(text) WHERE updated_at IS NOT NULL
)
SELECT month, count(*) AS n_words, avg(gap::INT) AS unknown_share,
       count(DISTINCT lemma) FILTER (gap AND month = first_month) AS n_new_gaps
FROM (SELECT *, min(month) OVER (PARTITION BY lemma) AS first_month FROM dated) GROUP BY month"""

CATEGORY_KEYWORDS = f"""{with_ctes(products(MCH, "full"), LEMMAS)},
usage AS (
    SELECT leaf, lemma, count(DISTINCT scan_cd) AS n_products FROM filed JOIN lemmas ON text_id = md5(text) GROUP BY ALL
), sizes AS (SELECT leaf, count(DISTINCT scan_cd) AS size FROM filed GROUP BY leaf),
weighted AS (
    SELECT *, n_products / size * ln((SELECT count(*) FROM sizes) / count(*) OVER (PARTITION BY lemma)) AS weight
    FROM usage JOIN sizes USING (leaf)
)
SELECT leaf AS category_l3_mch0,
       (row_number() OVER (PARTITION BY leaf ORDER BY round(weight, 9) DESC, lemma))::INT AS keyword_rank,
       lemma, n_products, weight
FROM weighted QUALIFY keyword_rank <= 5"""

ABBREVIATION_DICTIONARY = f"""
WITH all_rows AS (
    SELECT scan_cd, partial_desc AS proper, unnest([scan_desc, partial_desc_test]) AS rough
    FROM (FROM mch_train_test_nlp UNION ALL BY NAME FROM sdm_train_test_nlp)
), texts AS (SELECT proper AS text FROM all_rows UNION SELECT rough FROM all_rows), {LEMMAS}
SELECT s.lemma AS short_form, e.lemma AS expansion, count(DISTINCT scan_cd) AS n_products
FROM all_rows JOIN lemmas s ON s.text_id = md5(rough) JOIN lemmas e ON e.text_id = md5(proper)
WHERE s.lemma NOT IN (SELECT token FROM word_vectors) AND e.lemma IN (SELECT token FROM word_vectors)
  AND e.lemma LIKE array_to_string(string_split(s.lemma, ''), '%') || '%'
GROUP BY s.lemma, e.lemma HAVING n_products >= 2
QUALIFY row_number() OVER (PARTITION BY s.lemma ORDER BY n_products DESC, e.lemma) = 1"""
