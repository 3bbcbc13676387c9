-- uses: exam, decoded
SELECT ano_prova, nu_inscricao, landed_at, nu_nota_cn AS nota_cn, nu_nota_ch AS nota_ch,
    nu_nota_lc AS nota_lc, nu_nota_mt AS nota_mt, nu_nota_redacao AS nota_redacao,
    presence[4] AS presenca_mt, answers[6] AS renda_familiar
FROM exam JOIN decoded USING (record)
QUALIFY row_number() OVER (PARTITION BY ano_prova, nu_inscricao ORDER BY landed_at DESC) = 1
