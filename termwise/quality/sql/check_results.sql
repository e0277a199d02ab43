-- One row per check from `counted`, which has a row per model and a column "<check>:<columns>" per check.
SELECT model_name, split_part(rule, ':', 1) AS check_name, split_part(rule, ':', 2) AS column_name, failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM counted UNPIVOT (failures FOR rule IN (COLUMNS(* EXCLUDE (model_name))))
