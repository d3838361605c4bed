SELECT labeller, sentiment,
       row_number() OVER (PARTITION BY labeller, sentiment ORDER BY line_no)::INTEGER AS example_no,
       line_no, title
FROM load_labelled_headlines
WHERE sentiment IN ('positive', 'neutral', 'negative')
QUALIFY example_no <= 5
