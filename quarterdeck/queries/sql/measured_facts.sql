-- The filings of the seven measures, under their short names.
SELECT ticker, measure, period_end, val, filed, line_no
FROM load_facts
JOIN (VALUES
    ('Assets', 'assets'),
    ('Liabilities', 'liabilities'),
    ('Net Income (Loss) Attributable to Parent', 'net_income'),
    ('Entity Common Stock, Shares Outstanding', 'shares_main'),
    ('Common Stock, Shares, Outstanding', 'shares_alt'),
    ('Payments to Acquire Property, Plant, and Equipment', 'capex_paid'),
    ('Capital Expenditures Incurred but Not yet Paid', 'capex_unpaid')
) AS measures(fact_label, measure) USING (fact_label)
WHERE ticker IS NOT NULL AND period_end IS NOT NULL
