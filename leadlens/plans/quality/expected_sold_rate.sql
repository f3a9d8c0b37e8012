-- uses: source_income_bands
WITH rates AS (SELECT source, band, sum(sold) / sum(leads) AS rate FROM source_income_bands GROUP BY ALL)
SELECT source, affiliate_id, sum(leads)::BIGINT AS leads, sum(leads * rate) / sum(leads) AS expected_rate
FROM source_income_bands JOIN rates USING (source, band)
GROUP BY ALL
