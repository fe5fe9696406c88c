SELECT * FROM $builtin_results
