-- The mart of the earlier run date, over only the history that was known on that day.
WITH known_history AS MATERIALIZED (
    FROM delinquency_history
    WHERE obs_date <= $earlier_run_date
      AND (loaded_at IS NULL OR loaded_at < $earlier_run_date + 1)
)
FROM (
    WITH delinquency_history AS (FROM known_history)
    FROM ($earlier_mart)
)
