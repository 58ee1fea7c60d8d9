-- forced-labour employers and embargoed parties matched by digits-only tax id
WITH l AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS l_tax, employer_name,
         inclusion_date AS slave_labor_inclusion_date, workers_count
  FROM ({{stage_labor_list}}) s WHERE tax_id IS NOT NULL
),
e AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS e_tax,
    count(*) AS total_embargoes,
    bool_or(is_active_embargo) AS has_active_embargo,
    sum(coalesce(reported_area_ha, 0.0)) AS total_ibama_area_ha,
    max(embargo_date) AS last_embargo_date,
    list({'embargo_date': embargo_date, 'is_active_embargo': is_active_embargo, 'geometry_wkt': geometry_wkt}
      ORDER BY embargo_date ASC NULLS FIRST, is_active_embargo ASC NULLS FIRST, geometry_wkt ASC NULLS FIRST) AS ibama_details
  FROM ({{stage_embargoes}}) s WHERE tax_id IS NOT NULL
  GROUP BY 1
)
SELECT coalesce(l.l_tax, e.e_tax) AS tax_id, l.employer_name, l.l_tax IS NOT NULL AS has_slave_labor_risk,
  l.slave_labor_inclusion_date, l.workers_count, e.e_tax IS NOT NULL AS has_ibama_risk, e.total_embargoes,
  e.has_active_embargo, e.total_ibama_area_ha, e.last_embargo_date, e.ibama_details,
  l.l_tax IS NOT NULL AND e.e_tax IS NOT NULL AS is_recidivist_inter_agency
FROM l FULL OUTER JOIN e ON l.l_tax = e.e_tax
