SELECT file_path, position, reason FROM feed_records WHERE NOT is_valid
