SELECT fiscal_year, synthetic_tier_label, synthetic_adjustment_rate, count(*) AS hospitals,
    avg(payment_adjustment_factor - 1) AS mean_published_rate,
    avg(abs(payment_adjustment_factor - 1 - synthetic_adjustment_rate)) AS mean_absolute_gap
FROM {{backfill_payment_factors}}
WHERE synthetic_adjustment_rate IS NOT NULL AND payment_adjustment_factor IS NOT NULL
GROUP BY ALL
