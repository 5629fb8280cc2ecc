SELECT * EXCLUDE (last_contact, newest_pos, reason) FROM {screened_archive} WHERE reason IS NULL
