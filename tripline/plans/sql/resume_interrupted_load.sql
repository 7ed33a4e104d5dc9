SELECT source_file, status, raw_rows, clean_rows FROM backfill_state
