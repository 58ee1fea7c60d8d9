-- raw form-status values with row counts, null included
SELECT des_status_formulario, count(*) AS rows FROM embargo_register GROUP BY des_status_formulario
