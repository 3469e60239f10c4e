"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS n FROM words WHERE doc_id IS NULL AND len(w) > 0
), runs AS (
    SELECT doc_id, item, n, unnest(range(1, len(w) - n + 2)) AS place,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM words, widths WHERE doc_id IS NOT NULL OR n = least(len(w), 13)
), hits AS (
    SELECT d.doc_id, b.item, unnest(range(d.place, d.place + d.n)) AS place
    FROM runs d JOIN runs b USING (run) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
)
SELECT doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, len(w)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{round} AS (
    SELECT vec_id, v, cluster, list_sum([(v[i] - c[i]) * (v[i] - c[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM vectors, centroids_{round} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_CTE = """
means_{round} AS (
    SELECT cluster, i, floor(sum(v[i]) / count(*))::BIGINT AS x FROM assigned_{round}, range(1, 65) t(i) GROUP BY ALL
), centroids_{next} AS (
    SELECT cluster, coalesce(moved, c) AS c FROM centroids_{round}
    LEFT JOIN (SELECT cluster, list(x ORDER BY i) AS moved FROM means_{round} GROUP BY cluster) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, v AS c
    FROM vectors QUALIFY cluster < 16
), {",".join(f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(round=n, next=n + 1) for n in range(3))}, {_ASSIGN_CLUSTERS_CTE.format(round=3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""

# The columns of the quality report that do not depend on the trained model.
QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place, unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS words
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) t(step) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
    -- Marks add 17 characters to a turn where the digest has 2 line ends, and each escape adds 4.
    length(said) + 15 * n_turns + 4 * len(regexp_extract_all(said, '&|</?s>|\[/?INST\]')) AS formatted_chars
FROM joined
"""

# The columns of the whitened embeddings that do not depend on eigenvectors.
EMBEDDING_DEVIATIONS = """
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS i, floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), centred AS (
    SELECT vec_id, count(*) OVER (PARTITION BY i) AS n, n * x - sum(x) OVER (PARTITION BY i) AS apart FROM cells
)
SELECT vec_id, unnest(range(1, 33))::INTEGER AS component, n, deviation
FROM (SELECT vec_id, n, sum(apart * apart)::BIGINT AS deviation FROM centred GROUP BY ALL)
"""
