, linked AS (
    SELECT customer_id, event_at, list_filter(string_split(
               CASE WHEN contains(split_part(page_url, '#', 1), '?')
                    THEN substr(split_part(page_url, '#', 1), strpos(split_part(page_url, '#', 1), '?') + 1) END, '&'),
               lambda p: starts_with(p, 'utm_campaign=') AND length(p) > 13)[1][14:] AS utm_campaign
    FROM stg_s3__web_events
), credited AS (
    SELECT f.order_id, o.customer_id, f.gross_amount_usd,
           (SELECT arg_max(v.utm_campaign, (v.event_at, v.utm_campaign)) FROM linked v
            WHERE v.customer_id = o.customer_id AND v.event_at <= o.ordered_at AND v.utm_campaign IS NOT NULL) AS utm_campaign
    FROM fct_orders f JOIN stg_postgres__orders o USING (order_id)
)
SELECT utm_campaign, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(gross_amount_usd) AS DECIMAL(38, 2)) AS gross_amount_usd
FROM credited GROUP BY utm_campaign
