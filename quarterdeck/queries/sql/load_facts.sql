SELECT line_no, upper(t.clean) AS ticker, l.clean AS fact_label, v.number AS val,
       s.instant AS period_start, e.instant AS period_end, f.instant AS filed
FROM filing_facts
LEFT JOIN read_texts t ON t.raw = ticker
LEFT JOIN read_texts l ON l.raw = fact_label
LEFT JOIN read_texts v ON v.raw = val
LEFT JOIN read_texts s ON s.raw = period_start
LEFT JOIN read_texts e ON e.raw = period_end
LEFT JOIN read_texts f ON f.raw = filed
