SELECT * FROM stg_s3__marketing_spend
