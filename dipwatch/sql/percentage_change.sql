round((actual::DOUBLE / expected::DOUBLE - 1)::VARCHAR::DECIMAL(38, 20), 2)
