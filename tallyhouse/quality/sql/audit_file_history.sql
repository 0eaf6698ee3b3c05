SELECT row_number() OVER (ORDER BY started_at DESC, log_id DESC) AS position, *,
       epoch_us(completed_at) - epoch_us(started_at) AS duration_micros
FROM file_processing_log
ORDER BY 1
