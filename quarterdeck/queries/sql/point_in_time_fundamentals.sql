WITH grid AS (
    SELECT ticker, quarter, unnest(['assets', 'liabilities', 'net_income', 'shares_main',
                                    'shares_alt', 'capex_paid', 'capex_unpaid']) AS measure
    FROM quarterly_fundamentals
), hindsight AS (
    SELECT *, last_day(date_trunc('quarter', period_end) + INTERVAL 2 MONTH) AS quarter
    FROM latest_filings
    QUALIFY row_number() OVER (PARTITION BY ticker, measure, quarter ORDER BY period_end DESC) = 1
), winners_then AS (
    SELECT * FROM grid JOIN measured_facts USING (ticker, measure)
    WHERE filed::DATE <= quarter AND period_end::DATE <= quarter
    QUALIFY row_number() OVER (
        PARTITION BY ticker, measure, quarter, period_end ORDER BY filed DESC, line_no DESC) = 1
), known AS (
    SELECT * FROM winners_then WHERE val IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, measure, quarter ORDER BY period_end DESC) = 1
)
SELECT ticker, quarter, measure, hindsight.val AS panel_val, hindsight.filed AS panel_filed,
       known.val AS known_val, known.period_end AS known_period_end, known.filed AS known_filed
FROM grid
LEFT JOIN hindsight USING (ticker, quarter, measure)
LEFT JOIN known USING (ticker, quarter, measure)
