-- Cost-group name: text before each act marker, joined.
SELECT chave, CASE WHEN nome IS NULL THEN NULL ELSE
    (CASE WHEN instr(nome, '-Ato') > 0 THEN substr(nome, 1, instr(nome, '-Ato') - 1) ELSE '' END) ||
    (CASE WHEN instr(nome, '- Ato') > 0 THEN substr(nome, 1, instr(nome, '- Ato') - 1) ELSE '' END) END AS grupo
FROM code_table WHERE classe = -1895970001
