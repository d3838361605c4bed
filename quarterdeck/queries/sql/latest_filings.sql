SELECT * EXCLUDE (erased) FROM winning_filings WHERE NOT erased
