-- The 100 most recent runs that were not rejected.
SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at DESC, run_id DESC)::INT AS run_rank, run_id, batch_id, status, trigger, created_at
               FROM run_log WHERE status <> 'rejected') WHERE run_rank <= 100
