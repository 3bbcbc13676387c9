-- uses: eligible, school_resources
SELECT * FROM (
    SELECT ano_prova AS year, city, state, count(*) AS candidates,
        (median(nu_nota_cn) + median(nu_nota_ch) + median(nu_nota_lc) + median(nu_nota_mt)
            + median(nu_nota_redacao)) / 5 AS nota
    FROM eligible
    GROUP BY ALL
)
JOIN (
    SELECT year, city, state, count(*) AS school_rows, avg(qt_internet) AS internet_per_school,
        avg(qt_infraestrutura) AS facilities_per_school
    FROM school_resources
    GROUP BY ALL
) USING (year, city, state)
