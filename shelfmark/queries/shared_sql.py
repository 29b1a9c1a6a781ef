"""Common table expressions (CTEs) shared by the SQL equivalents of the queries."""

from shelfmark.taxonomy import Taxonomy

ROUNDED_SCORE = "round(similarity_score, 9)"


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(cte.strip() for cte in ctes) + "\n"


def sample_predicate(key: str = "scan_cd", n_deciles: int = 9) -> str:
    """Build a predicate that checks whether the key's hash is in the lowest ``n_deciles`` deciles of the hash range."""
    return f"(md5('123:' || {key}) < '{-(-n_deciles * 2**128 // 10):032x}')"


def hash_decile(key: str = "scan_cd") -> str:
    """Build an expression for the zero-based decile of the key's hash within the hash range."""
    return (
        "("
        + " + ".join(
            f"(NOT {sample_predicate(key, n_deciles)})::INT"
            for n_deciles in range(1, 10)
        )
        + ")"
    )


def l2_normalise(vector: str) -> str:
    norm = f"sqrt(list_dot_product({vector}, {vector}))"
    return f"list_transform({vector}, lambda c: coalesce(c / nullif({norm}, 0), 0))"


def stored_path(taxonomy: Taxonomy, suffix: str = "") -> str:
    """Build a select list that aliases the category levels to their stored column names."""
    return ", ".join(
        f"{level}{suffix} AS {stored_name}"
        for level, stored_name in taxonomy.levels.items()
    )


def products(
    taxonomy: Taxonomy, desc_type: str = "partial", where: str = "true"
) -> str:
    """Build CTEs for both product tables, with canonical column names, and the datasets a run derives from them."""
    path_columns = ", ".join(
        f"{stored_name} AS {level}" for level, stored_name in taxonomy.levels.items()
    )
    return f"""
labelled AS (
    SELECT scan_cd, scan_desc, {path_columns}, {taxonomy.block} AS block,
           {desc_type}_desc AS text, {desc_type}_desc_test AS test_text, updated_at
    FROM {taxonomy.labelled_table} WHERE {where}
), unlabelled AS (
    SELECT scan_cd, scan_desc, {taxonomy.block} AS block, {desc_type}_desc AS text, updated_at
    FROM {taxonomy.unlabelled_table} WHERE {where}
), filed AS (SELECT * FROM labelled WHERE leaf IS NOT NULL),
train AS (SELECT * FROM filed WHERE {sample_predicate()}),
train_sup AS (SELECT * FROM labelled WHERE scan_cd NOT IN (SELECT scan_cd FROM train)),
test AS (SELECT * REPLACE (test_text AS text) FROM train_sup),
pred AS (
    SELECT * FROM unlabelled WHERE block IN (SELECT block FROM train)
    QUALIFY row_number() OVER (PARTITION BY scan_desc ORDER BY scan_cd, block, text) = 1
), texts AS (SELECT text FROM labelled UNION SELECT test_text FROM labelled UNION SELECT text FROM unlabelled)"""


# Tokens and lemmas for every text, with the text's MD5 hash as the join key.
LEMMAS = r"""
tokens AS (
    SELECT md5(text) AS text_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS token
    FROM (SELECT text, regexp_extract_all(lower(text), '\p{L}+') AS words FROM texts)
), lemmas AS (
    SELECT text_id, pos, token, coalesce(lemma, token) AS lemma
    FROM tokens LEFT JOIN lemma_forms ON form = token
    WHERE token NOT IN (SELECT lower(word) FROM stop_words)
)"""


def mean_vectors(relation: str, group_keys: str, vector: str) -> str:
    """Build a subquery that returns each group's vector count ``n`` and element-wise ``mean``."""
    return f"""(
    SELECT {group_keys}, max(n) AS n, list(x ORDER BY i) AS mean FROM (
        SELECT {group_keys}, i, count(*) AS n, avg(x) AS x
        FROM (SELECT {group_keys}, generate_subscripts({vector}, 1) AS i, unnest({vector})::DOUBLE AS x FROM {relation})
        GROUP BY ALL
    ) GROUP BY ALL
)"""


WORDS = f"""{LEMMAS},
words AS (SELECT text_id, pos, lemma, embedding FROM lemmas JOIN word_vectors v ON v.token = lemma)"""

AVERAGED_VECTORS = f"""{WORDS},
vectors AS (
    SELECT text_id, n, mean, {l2_normalise("mean")} AS features FROM {mean_vectors("words", "text_id", "embedding")}
)"""

RECURRENT_VECTORS = f"""{WORDS},
transitions AS (
    SELECT matrix_name, list_transform(range(d), lambda r: weights[d * r + 1 : d * r + d]::DOUBLE[]) AS matrix
    FROM (SELECT *, sqrt(len(weights))::INT AS d FROM encoder_weights) WHERE matrix_name IN ('forward', 'backward')
), steps AS (
    SELECT text_id, matrix_name, embedding::DOUBLE[] AS word,
           row_number() OVER (PARTITION BY text_id, matrix_name ORDER BY if(matrix_name = 'forward', pos, -pos)) AS t
    FROM (SELECT *, unnest(['forward', 'backward']) AS matrix_name FROM words)
), states AS (
    SELECT text_id, matrix_name, t, list_transform(word, lambda x: tanh(x)) AS state FROM steps WHERE t = 1
    UNION ALL
    SELECT s.text_id, s.matrix_name, s.t,
           list_transform(list_zip(s.word, m.matrix), lambda z: tanh(z[1] + list_dot_product(z[2], p.state)))
    FROM states p
    JOIN steps s ON s.text_id = p.text_id AND s.matrix_name = p.matrix_name AND s.t = p.t + 1
    JOIN transitions m ON m.matrix_name = s.matrix_name
), vectors AS (SELECT text_id, {l2_normalise("mean")} AS features FROM {mean_vectors("states", "text_id", "state")})"""


def join_vectors(relation: str) -> str:
    """Build a subquery that joins ``features`` onto ``relation``, dropping rows without a vector."""
    return f"(SELECT r.*, features FROM {relation} r JOIN vectors ON text_id = md5(r.text))"


def pairs(
    queries: str = "unlabelled", catalogue: str = "filed", name: str = "pairs"
) -> str:
    """Build a CTE that joins query and catalogue rows on ``block`` and scores each pair."""
    return f"""
{name} AS (
    SELECT q.* EXCLUDE (features), c.scan_cd AS scan_cd_matched, c.leaf AS leaf_matched, c.parent AS parent_matched,
           c.grandparent AS grandparent_matched, c.root AS root_matched, c.text AS text_matched,
           c.updated_at AS updated_at_matched, list_dot_product(q.features, c.features) AS similarity_score
    FROM {join_vectors(queries)} q JOIN {join_vectors(catalogue)} c ON q.block = c.block
)"""


def best(
    ties: str = "leaf_matched",
    source: str = "pairs",
    per: str = "scan_cd",
    name: str = "best",
) -> str:
    """Build a CTE with the top-scoring pair in each ``per`` group, breaking ties by matched key and then ``ties``."""
    return f"""
{name} AS (
    SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {ROUNDED_SCORE} DESC, scan_cd_matched, {ties}) = 1
)"""


def assignment_ctes(taxonomy: Taxonomy, *ctes: str) -> str:
    """Build a WITH clause that defines the ``pairs`` of unlabelled and labelled rows, followed by ``ctes``."""
    return with_ctes(products(taxonomy), AVERAGED_VECTORS, pairs(), *ctes)


def evaluation_ctes(
    taxonomy: Taxonomy,
    *ctes: str,
    ties: str = "leaf_matched, leaf",
    where: str = "true",
) -> str:
    """Build a WITH clause that defines the test/train ``pairs`` and their ``best`` matches, followed by ``ctes``."""
    return with_ctes(
        products(taxonomy, where=where),
        AVERAGED_VECTORS,
        pairs("test", "train"),
        best(ties),
        *ctes,
    )


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


# Connected components: computes each node's `component` and `component_size`.
# Requires `nodes (node)` and `edges (a, b)`, with every edge listed in both directions.
COMPONENTS = """
reached AS (
    SELECT node, node AS other FROM nodes UNION SELECT node, b FROM reached JOIN edges ON a = other
), components AS (SELECT node, min(other) AS component, count(*) AS component_size FROM reached GROUP BY node)"""

PATH_TIE_BREAKERS = "leaf_matched, parent_matched, grandparent_matched, root_matched"
