WITH tokens AS (
    SELECT headline_id, title, generate_subscripts(parts, 1) AS pos, unnest(parts) AS word
    FROM (SELECT *, regexp_extract_all(title, '[^\pZ\t-\r\x85]+') AS parts FROM headlines)
), stripped AS (
    SELECT *, regexp_replace(lower(word), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS bare
    FROM tokens
), entries AS (
    SELECT stripped.*, coalesce(whole.kind, part.kind) AS word_kind,
           coalesce(if(whole.kind IS NULL, part.valence, whole.valence), 0) AS strength,
           if(word_kind = 'booster', strength, 0) AS boost
    FROM stripped
    LEFT JOIN lexicon whole ON whole.token = lower(word)
    LEFT JOIN lexicon part ON part.token = bare
), adjusted AS (
    SELECT headline_id, word_kind,
           (strength + sign(strength) * (
               if(word = upper(word) AND word <> lower(word) AND title <> upper(title), 0.733, 0)
               + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w
               + 0.9 * lag(boost, 3, 0) OVER w))
           * pow(-0.74, count(*) FILTER (word_kind = 'negator')
                            OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * (1 + 0.5 * coalesce(
               sign(pos - min(pos) FILTER (bare = 'but') OVER (PARTITION BY headline_id)), 0))
               AS tone
    FROM entries
    WINDOW w AS (PARTITION BY headline_id ORDER BY pos)
), sums AS (
    SELECT headline_id, round(sum(tone), 9) AS total
    FROM adjusted
    WHERE word_kind = 'word'
    GROUP BY headline_id
)
SELECT headline_id, coalesce(s / sqrt(s * s + 15), 0) AS compound
FROM (
    SELECT headline_id,
           total + sign(total) * 0.292 * least(len(regexp_extract_all(title, '!')), 4) AS s
    FROM headlines LEFT JOIN sums USING (headline_id)
)
