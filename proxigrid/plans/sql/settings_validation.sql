-- Each settings row with its first problem: eps, then cell_factor, then k.
SELECT run_id, reason IS NULL AS valid, reason FROM (
  SELECT run_id, CASE WHEN eps IS NULL OR NOT isfinite(eps) OR eps <= 0 THEN 'eps'
                      WHEN cell_factor IS NULL OR cell_factor < 1 THEN 'cell_factor'
                      WHEN k IS NOT NULL AND k < 0 THEN 'k' END AS reason
  FROM run_settings)
