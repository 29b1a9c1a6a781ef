"""What the queries in :mod:`shelfmark.queries.learning` return, as SQL, for those with one right answer."""

from shelfmark.queries.shared_sql import (
    AVERAGED_VECTORS,
    ROUNDED_SCORE,
    LEMMAS,
    join_vectors,
    mean_vectors,
    products,
    l2_normalise,
    with_ctes,
)
from shelfmark.taxonomy import MCH, SDM

TFIDF_MATCH = f"""{with_ctes(products(MCH), LEMMAS)},
fitted AS (SELECT DISTINCT scan_cd, text_id, lemma FROM filed JOIN lemmas ON text_id = md5(text)),
frequencies AS (SELECT lemma, count(*) AS df FROM fitted GROUP BY lemma),
raw AS (
    SELECT text_id, lemma,
           tf * (1 + ln(((SELECT count(DISTINCT (scan_cd, text_id)) FROM fitted) + 1) / (coalesce(df, 0) + 1))) AS w
    FROM (SELECT text_id, lemma, count(*) AS tf FROM lemmas GROUP BY ALL) LEFT JOIN frequencies USING (lemma)
), weights AS (SELECT text_id, lemma, w / sqrt(sum(w * w) OVER (PARTITION BY text_id)) AS w FROM raw)
SELECT q.scan_cd, c.scan_cd AS scan_cd_matched, c.leaf AS category_l3_mch0, sum(a.w * b.w) AS similarity_score
FROM (SELECT DISTINCT scan_cd, block, text FROM unlabelled) q
JOIN (SELECT DISTINCT scan_cd, block, text, leaf FROM filed) c ON q.block = c.block
JOIN weights a ON a.text_id = md5(q.text)
JOIN weights b ON b.text_id = md5(c.text) AND a.lemma = b.lemma
GROUP BY q.scan_cd, q.block, q.text, c.scan_cd, c.text, c.leaf
QUALIFY row_number() OVER (PARTITION BY q.scan_cd ORDER BY {ROUNDED_SCORE} DESC, c.scan_cd, c.leaf) = 1"""

_MEMBERS = join_vectors("(SELECT DISTINCT block, leaf, scan_cd, text FROM filed)")
CENTROID_CLASSIFIER = f"""{with_ctes(products(SDM), AVERAGED_VECTORS)},
centres AS (SELECT block, leaf, {l2_normalise("mean")} AS centre FROM {mean_vectors(_MEMBERS, "block, leaf", "features")})
SELECT scan_cd, leaf AS category_l4_sdmfl, list_dot_product(features, centre) AS similarity_score
FROM {join_vectors("unlabelled")} JOIN centres USING (block)
QUALIFY row_number() OVER (PARTITION BY scan_cd ORDER BY {ROUNDED_SCORE} DESC, leaf) = 1"""

NAIVE_BAYES_CATEGORY = f"""{with_ctes(products(MCH), LEMMAS)},
counts AS (SELECT block, leaf, lemma, count(*) AS n FROM filed JOIN lemmas ON text_id = md5(text) GROUP BY ALL),
leaves AS (
    SELECT block, leaf, count(*) / sum(count(*)) OVER (PARTITION BY block) AS prior,
           (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.block = f.block AND c.leaf = f.leaf) AS total,
           (SELECT count(DISTINCT lemma) FROM counts c WHERE c.block = f.block) AS vocabulary
    FROM filed f GROUP BY block, leaf
), asked AS (SELECT DISTINCT scan_cd, block, text FROM unlabelled),
joint AS (
    SELECT q.scan_cd, q.block, q.text, l.leaf,
           ln(max(prior)) + coalesce(sum(ln((coalesce(n, 0) + 1) / (total + vocabulary))) FILTER (known), 0) AS score
    FROM asked q
    JOIN leaves l ON l.block = q.block
    LEFT JOIN lemmas w ON w.text_id = md5(q.text)
    LEFT JOIN (SELECT DISTINCT block, lemma, true AS known FROM counts) v ON v.block = q.block AND v.lemma = w.lemma
    LEFT JOIN counts c ON c.block = q.block AND c.leaf = l.leaf AND c.lemma = w.lemma
    GROUP BY ALL
), odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY scan_cd, block, text)) AS odds FROM joint),
posteriors AS (SELECT *, odds / sum(odds) OVER (PARTITION BY scan_cd, block, text) AS probability FROM odds)
SELECT scan_cd, block AS sdm_fl_desc, text AS partial_desc, leaf AS category_l3_mch0, probability FROM posteriors
QUALIFY row_number() OVER (PARTITION BY scan_cd, block, text ORDER BY round(probability, 9) DESC, leaf) = 1"""
