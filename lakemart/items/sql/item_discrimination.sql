-- uses: responses
SELECT ano_prova, area, co_prova, position, count(*) AS sheets, avg(is_right) AS correct_share,
    if(min(is_right) < max(is_right) AND min(rest) < max(rest),
    round(corr(is_right, rest), 9), NULL)
        AS discrimination
FROM (SELECT *, sum(is_right) OVER (PARTITION BY record, area) - is_right AS rest FROM responses)
GROUP BY ALL
