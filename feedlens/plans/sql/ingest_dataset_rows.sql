SELECT * EXCLUDE (cycle_id) FROM {{dataset_records}}
