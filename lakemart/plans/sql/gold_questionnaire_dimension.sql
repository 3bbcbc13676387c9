-- uses: facts
SELECT DISTINCT id_questionario_socio_economico,
    answers[1] AS serie_pai_estudou, answers[2] AS serie_mae_estudou, answers[3] AS ocupacao_pai,
    answers[4] AS ocupacao_mae, q005 AS pessoas_na_residencia, answers[6] AS renda_familiar,
    answers[7] AS possui_empregado_domestico, answers[8] AS residencia_possui_banheiro,
    answers[9] AS residencia_possui_quartos, answers[10] AS possui_carros,
    answers[11] AS possui_motocicleta, answers[12] AS possui_geladeira,
    answers[13] AS possui_freezer, answers[14] AS possui_maquina_lavar,
    answers[15] AS possui_maquina_secar, answers[16] AS possui_micro_ondas,
    answers[17] AS possui_lavar_louca, answers[18] AS possui_aspirador_po, answers[19] AS possui_tv,
    answers[20] AS possui_dvd, answers[21] AS possui_tv_assinatura, answers[22] AS possui_celular,
    answers[23] AS possui_telefone_fixo, answers[24] AS possui_computador,
    answers[25] AS possui_internet, answers[26] AS concluiu_ensino_medio,
    answers[27] AS tipo_escola_frequentada
FROM facts
