SELECT source_file, status, row_count FROM backfill_state
