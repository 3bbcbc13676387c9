SELECT nu_ano_censo, count(*) AS row_count, count(DISTINCT co_entidade) AS schools,
    coalesce(sum(length(no_entidade)), 0)::BIGINT AS name_chars
FROM school_census
GROUP BY ALL
