SELECT id, date || '|' || username || '|' || urls AS value FROM published_fields
