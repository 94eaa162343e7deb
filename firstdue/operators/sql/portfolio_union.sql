-- The three conformed feeds, repeats kept.
-- uses: conform_finance, conform_cards, conform_retail
FROM conform_finance UNION ALL FROM conform_cards UNION ALL FROM conform_retail
