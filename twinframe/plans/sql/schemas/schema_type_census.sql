SELECT path, kind, n_records, first_record_id FROM twin_census
