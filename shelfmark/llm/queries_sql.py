"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"""

MIX_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS per_weight
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BASE_PHRASE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
places AS (
    SELECT row_no, place, CASE
        WHEN word = 'cc' AND lead(word) OVER own = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER own = 'public' AND lead(word, 2) OVER own = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER own = 'rights' AND lead(word, 2) OVER own = 'reserved' THEN 'reserved'
    END AS label
    FROM placed WINDOW own AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           ((('0x' || substr(hex, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31) + 1
       ]), '') AS payload_digest,
       if(row_number() OVER alike = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER alike = 1, NULL, first_value(page_id) OVER alike) AS refers_to
FROM payloads WINDOW alike AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
"""

SURFACE_METRICS_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM placed WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""
