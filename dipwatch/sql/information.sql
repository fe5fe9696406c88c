'Actual impressions: ' || actual || ' | Expected impressions: ' || expected || ' | Percentage: ' || CASE
    WHEN $percentage_change > 0 THEN format('{:,}% above the threshold', ($percentage_change * 100)::BIGINT)
    WHEN $percentage_change < 0 THEN format('{:,}% below the threshold', ($percentage_change * -100)::BIGINT)
    ELSE 'Threshold was met exactly'
END
