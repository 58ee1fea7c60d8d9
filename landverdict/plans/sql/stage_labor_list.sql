-- forced-labour list: latest per raw (tax id, workplace, inclusion date), cleaned
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY cnpjcpf, estabelecimento, inclusao_no_cadastro_de_empregadores
      ORDER BY ingested_at DESC, id DESC NULLS LAST, empregador DESC NULLS LAST, uf DESC NULLS LAST,
        ano_da_acao_fiscal DESC NULLS LAST, trabalhadores_envolvidos DESC NULLS LAST, cnae DESC NULLS LAST,
        decisao_administrativa_de_procedencia DESC NULLS LAST, file_hash DESC NULLS LAST, source_filename DESC NULLS LAST) AS rn
  FROM labor_list
)
SELECT id AS record_id, upper(trim(empregador)) AS employer_name,
  replace(replace(replace(cnpjcpf, '.', ''), '-', ''), '/', '') AS tax_id,
  upper(trim(uf)) AS state, upper(trim(estabelecimento)) AS property_location_raw,
  CASE WHEN regexp_matches(ano_da_acao_fiscal, '^\s*[-+]?[0-9]+\s*$') THEN try_cast(trim(ano_da_acao_fiscal) AS BIGINT) END AS fiscal_year,
  CASE WHEN regexp_matches(trabalhadores_envolvidos, '^\s*[-+]?[0-9]+\s*$') THEN try_cast(trim(trabalhadores_envolvidos) AS BIGINT) END AS workers_count,
  upper(trim(cnae)) AS economic_activity_code,
  coalesce(try_strptime(substr(trim(inclusao_no_cadastro_de_empregadores), 1, 10), '%d/%m/%Y'),
           try_strptime(substr(trim(inclusao_no_cadastro_de_empregadores), 1, 10), '%Y-%m-%d'))::DATE AS inclusion_date,
  coalesce(try_strptime(substr(trim(decisao_administrativa_de_procedencia), 1, 10), '%d/%m/%Y'),
           try_strptime(substr(trim(decisao_administrativa_de_procedencia), 1, 10), '%Y-%m-%d'))::DATE AS decision_date,
  ingested_at
FROM ranked WHERE rn = 1
