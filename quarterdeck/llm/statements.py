"""Brute-force DuckDB reference queries for some of the corpus reports."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS entries
    FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        coalesce(
            list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.entries, other.entries)]), 0
        )::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
beginnings(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM beginnings, letters WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT
        doc_id,
        coalesce(lang, '') AS part,
        coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT
        part,
        coalesce(quality = 1, false) AS is_good,
        coalesce(toxic = 1, false) AS is_toxic,
        concat(
            IF(len(words) < 200, 'A', ''),
            IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
walks AS (
    SELECT
        *,
        contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM failures, beginnings, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
),
counts AS (
    SELECT
        part,
        filter_order,
        step::INTEGER AS step,
        count(*) FILTER (arrives AND NOT fails) AS kept,
        count(*) FILTER (arrives AND fails) AS removed,
        count(*) FILTER (fails AND NOT arrives) AS redundant,
        count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
        count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
        count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost
    FROM walks
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counts
"""
