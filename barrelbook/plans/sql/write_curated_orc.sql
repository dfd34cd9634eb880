SELECT *, quarter_key[1:4]::INT AS data_year
FROM balances
WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
