-- uses: folded
-- The census records, numbered, with the folded city and the id of the city-year.
SELECT row_number() OVER () AS record, school_census.*, nu_ano_censo AS year,
    folded_name AS city, sg_uf AS state,
    sha256(concat(nu_ano_censo, folded_name, sg_uf, 'wU0bRB')) AS id_cidade_ano
FROM school_census LEFT JOIN folded ON name = no_municipio
