-- uses: exam
SELECT nu_ano, sum(copies)::BIGINT AS row_count, count(*) AS registrations,
    sum(copies - versions)::BIGINT AS verbatim_repeats, sum(versions - 1)::BIGINT AS corrections,
    count(*) FILTER (versions > 1) AS corrected_registrations,
    count(*) FILTER (essays[1] IS DISTINCT FROM essays[-1]) AS essay_changed
FROM (
    SELECT nu_ano, nu_inscricao, count(*) AS copies, count(DISTINCT landed_at) AS versions,
        list(nu_nota_redacao ORDER BY landed_at) AS essays
    FROM exam
    GROUP BY ALL
)
GROUP BY ALL
