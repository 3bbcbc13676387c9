-- uses: eligible, decoded
-- The eligible records with their decoded values and their three ids.
SELECT *,
    sha256(ano_prova || city || state || 'wU0bRB') AS id_cidade_ano,
    sha256('{' || array_to_string([coalesce(v, 'null') FOR v IN profile], ', ') || '}wU0bRB')
        AS id_participante,
    sha256('{' || array_to_string([coalesce(v, 'null') FOR v IN answers], ', ') || '}wU0bRB')
        AS id_questionario_socio_economico
FROM eligible JOIN decoded USING (record)
