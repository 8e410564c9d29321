-- Distinct exam claims, the member code read as a whole number.
SELECT nk_guia, chave,
    CASE WHEN regexp_full_match(trim(codigo), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(regexp_extract(trim(codigo), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS codigo,
    beneficiario, cpf_beneficiario, sexo, idade_beneficiario, data_nascimento, carteirinha, benf_celular,
    benf_telefone, executante_nome, especialidade_exec, solicitante_nm, especialidade_solid, credenciado_nome,
    credenciado_nmclasse, credenciado_classe, credenciado_espec, senha_atendimento, data_solicitacao,
    data_realizacao, codigo_procedimento, nome_procedimento, scompetencia, grupoempresa, contratonome,
    nomeproduto, nomeaps
FROM (SELECT DISTINCT * FROM exam_claim)
