SELECT * FROM fct_marketing_spend
