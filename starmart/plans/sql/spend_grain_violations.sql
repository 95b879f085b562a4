SELECT spend_date, channel, count(*) AS spend_rows, count(DISTINCT campaign) AS campaigns
FROM stg_s3__marketing_spend
GROUP BY spend_date, channel
HAVING count(*) > 1
