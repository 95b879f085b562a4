SELECT spend_month, channel_name, spend_usd, impressions, clicks,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_through_rate,
       CAST(CASE WHEN clicks > 0 THEN ((2 * CAST(spend_usd * 100 AS HUGEINT) + clicks) // (2 * clicks)) * 0.01
                 ELSE 0 END AS DECIMAL(22, 2)) AS cost_per_click
FROM (
    SELECT CAST(f.spend_date_key // 100 AS INTEGER) AS spend_month, c.channel_name,
           CAST(coalesce(sum(f.spend_usd), 0) AS DECIMAL(22, 2)) AS spend_usd,
           CAST(coalesce(sum(f.impressions), 0) AS BIGINT) AS impressions,
           CAST(coalesce(sum(f.clicks), 0) AS BIGINT) AS clicks
    FROM fct_marketing_spend f JOIN dim_channels c ON c.channel_key = f.channel_key
    GROUP BY 1, 2
)
