WITH centred AS (
    SELECT feed_id, sub_category, quarter_key, quantity, median(quantity) OVER series AS series_median
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
    WINDOW series AS (PARTITION BY feed_id, sub_category)
    QUALIFY count(*) OVER series >= 12
),
spreads AS (
    SELECT *, round(median(abs(quantity - series_median)) OVER (PARTITION BY feed_id, sub_category), 6)
                  AS spread
    FROM centred
)
SELECT *, (quantity - series_median) / spread AS score
FROM spreads
WHERE spread > 0 AND round(abs(quantity - series_median) - 10 * spread, 6) > 0
