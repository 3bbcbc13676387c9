-- uses: facts
SELECT DISTINCT id_participante, profile[1] AS faixa_etaria, profile[2] AS sexo,
    profile[3] AS estado_civil, profile[4] AS cor_raca, profile[5] AS nacionalidade,
    profile[6] AS conclusao_ensino_medio, profile[7] AS ano_conclusao_ensino_medio,
    profile[8] AS tipo_escola, profile[9] AS tipo_ensino, profile[10] AS treineiro
FROM facts
