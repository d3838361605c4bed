SELECT list_pos, row_number() OVER (ORDER BY list_pos) AS symbol_no, upper(s.clean) AS ticker,
       first_value(coalesce(n.clean, ''))
           OVER (PARTITION BY upper(s.clean) ORDER BY list_pos DESC) AS company
FROM listings
JOIN trimmed_texts s ON s.raw = symbol AND NOT starts_with(s.clean, '#')
LEFT JOIN trimmed_texts n ON n.raw = security_name
