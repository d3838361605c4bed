SELECT ticker, window_start, window_end
FROM request_plan ANTI JOIN fetch_ledger USING (ticker, window_start, window_end)
