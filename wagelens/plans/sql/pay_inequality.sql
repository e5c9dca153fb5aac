-- Deciles and the Gini coefficient of offered and official pay.
WITH pay AS (
    SELECT 'offered' AS side, region, salary_offer::DOUBLE AS amount FROM job_listings
    UNION ALL
    SELECT 'official', region, value FROM wage_structure
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, region ORDER BY amount) AS place
    FROM pay
    WHERE region IS NOT NULL AND isfinite(amount) AND amount > 0
)
SELECT
    side,
    region,
    count(*) AS amounts,
    quantile_cont(amount, 0.1) AS p10,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.9) AS p90,
    p90 / p10 AS decile_ratio,
    2 * sum(place * amount) / (amounts * sum(amount)) - (amounts + 1) / amounts AS gini
FROM numbered
GROUP BY side, region
