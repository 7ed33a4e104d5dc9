SELECT source_file FROM first_files WHERE source_file NOT IN (SELECT source_file FROM backfill_state WHERE status = 'completed')
