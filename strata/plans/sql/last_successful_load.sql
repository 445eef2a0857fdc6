SELECT table_name, file_name, max(job_end_date) AS max_job_end_date
FROM load_history WHERE table_load_status = 'Succeeded' GROUP BY table_name, file_name
