SELECT path, modification_time, length FROM trail_files
