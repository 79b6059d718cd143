-- The current members as the price vendor spells them: a dash marks the share class.
SELECT translate(symbol, '.', '-') AS ticker
FROM index_companies
WHERE date_added IS NOT NULL
GROUP BY ALL
