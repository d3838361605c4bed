-- The last-filed row of every fact, also where it has no value.
SELECT ticker, measure, period_end, val, filed, line_no, val IS NULL AS erased
FROM measured_facts
QUALIFY row_number() OVER (
    PARTITION BY ticker, measure, period_end ORDER BY filed DESC NULLS FIRST, line_no DESC) = 1
