WITH questions AS (
    SELECT DISTINCT message_id, body,
           [rtrim(run, '.-') FOR run IN regexp_extract_all(body, '[A-Za-z0-9.-]+')] AS runs
    FROM chat_messages
    WHERE contains(lower(body), 'recommend')
)
SELECT message_id, replace(upper(coalesce(
    nullif(regexp_extract(body, '[''"(\[]([A-Za-z][A-Za-z0-9.-]{0,6})[''")\]]', 1), ''),
    [run FOR run IN runs IF regexp_full_match(run, '[A-Za-z].{0,6}') AND upper(run) NOT IN (
        'DO', 'YOU', 'RECOMMEND', 'STOCK', 'THE', 'A', 'AN', 'BUY', 'SELL', 'LONG', 'SHORT', 'OF',
        'FOR', 'IS', 'THIS')][-1]
)), '-', '.') AS ticker
FROM questions
