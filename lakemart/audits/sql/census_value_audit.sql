-- uses: census_values
SELECT year AS nu_ano_censo, field AS field_name, count(*) - count(raw) AS null_count,
    count(raw) - count(number) - count(day) AS invalid_count,
    count(number) + count(day) AS valid_count, count(*) FILTER (number = 88888) AS marker_count,
    max(number) FILTER (number != 88888) AS max_other
FROM census_values
WHERE regexp_matches(field, '^(qt|dt)_')
GROUP BY ALL
