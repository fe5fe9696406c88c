SELECT * FROM $decoded WHERE execution_id IS NOT NULL
