-- The 63 features with one row per ticker, quarter and feature.
WITH base AS (
    SELECT * FROM panel_base_metrics
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ticker, quarter))))
), tracked AS (
    SELECT *, [lag(value, 1) OVER w, lag(value, 2) OVER w, lag(value, 3) OVER w,
               lag(value, 4) OVER w] AS back
    FROM base
    WHERE metric NOT IN ('NewsPos', 'NewsNeg', 'NewsNeu')
    WINDOW w AS (PARTITION BY ticker, metric ORDER BY quarter)
)
SELECT ticker, quarter, metric AS feature, value FROM base
UNION ALL
SELECT ticker, quarter, metric || '_lag' || unnest([1, 2, 3, 4]), unnest(back)
FROM tracked WHERE metric = 'RelativeReturn'
UNION ALL
SELECT ticker, quarter, metric || '_pctchg_qoq', (value - back[1]) / nullif(back[1], 0) FROM tracked
UNION ALL
SELECT ticker, quarter, metric || '_pctchg_yoy', (value - back[4]) / nullif(back[4], 0) FROM tracked
UNION ALL
SELECT ticker, quarter, 'log1p_' || metric, CASE WHEN value > -1 THEN ln(1 + value) END
FROM tracked WHERE metric NOT IN ('RelativeReturn', 'ret_vol_q', 'vol_vol_q', 'NewsPosMinusNeg')
