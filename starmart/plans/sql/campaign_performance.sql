SELECT campaign, first_spend_date, last_spend_date, days, spend_usd, impressions, clicks,
       CAST(CASE WHEN clicks > 0 THEN ((2 * CAST(spend_usd * 100 AS HUGEINT) + clicks) // (2 * clicks)) * 0.01
                 ELSE 0 END AS DECIMAL(22, 2)) AS cost_per_click
FROM (
    SELECT campaign, min(spend_date) AS first_spend_date, max(spend_date) AS last_spend_date,
           count(DISTINCT spend_date) AS days,
           CAST(coalesce(sum(spend_usd), 0) AS DECIMAL(22, 2)) AS spend_usd,
           CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
    FROM fct_marketing_spend
    GROUP BY campaign
)
