SELECT * FROM early_dim_promo
UNION ALL
SELECT * FROM dim_promo ANTI JOIN early_dim_promo USING (promo_key)
