"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ITEM_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
),
covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
),
spans AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (opens) AS n_spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
    doc_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_ITEM_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ITEM_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM items
    WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows USING (content)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""


def _build_assignment_cte(step: int) -> str:
    return f"""
assigned{step} AS (
    SELECT vec_id, unnest(min({{'distance': distance, 'cluster': cluster}}))
    FROM (
        SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
        FROM components JOIN centroids{step} USING (place)
        GROUP BY ALL)
    GROUP BY vec_id
)"""


def _build_centroid_update_cte(step: int) -> str:
    return f"""
centroids{step + 1} AS (
    SELECT cluster, place, coalesce((total - (total % size + size) % size) // size, c)::BIGINT AS c
    FROM centroids{step} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS size
        FROM components JOIN assigned{step} USING (vec_id)
        GROUP BY ALL) USING (cluster, place)
)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH usable AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
),
centroids0 AS (
    SELECT cluster, place, x AS c
    FROM components JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster
        FROM usable QUALIFY cluster < 40) USING (vec_id)
),
{",".join(f"{_build_assignment_cte(step)},{_build_centroid_update_cte(step)}" for step in range(5))},
{_build_assignment_cte(5)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned5 JOIN (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids5 GROUP BY cluster) USING (cluster)
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
        ) AS words
    FROM documents
),
counts AS (
    SELECT lang, phrase, size, count(*) AS a
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY ALL
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND a >= 30),
cuts AS (
    SELECT c.lang, c.phrase, c.a, l.a AS l, r.a AS r,
        (2000000 * c.a::HUGEINT // (l.a + r.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(words[:k], ' ')
    JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, a, unnest([
        array_to_string(words[i:i + k - 1], ' ') FOR i IN range(1, size - k + 2)]) AS phrase
    FROM (SELECT *, unnest(range(2, size)) AS k FROM candidates)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM (
    SELECT * FROM cuts c
    ANTI JOIN inside i ON i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.a >= 80 * c.a)
JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
