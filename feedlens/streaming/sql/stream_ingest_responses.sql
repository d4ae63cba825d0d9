SELECT fetch_id, position, source, title, content, "timestamp" FROM {{api_records}}
