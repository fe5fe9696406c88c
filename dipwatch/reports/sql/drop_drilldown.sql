WITH RECURSIVE cells AS (
    SELECT monitor_id,
        [['browser_version', browser_version], ['country_code', country_code], ['device_type', device_type]] AS slices,
        count(DISTINCT page_view_id) FILTER (received_date = '2024-02-29')
        - count(DISTINCT page_view_id) FILTER (received_date = '2024-03-07') AS loss
    FROM $matched
    WHERE received_date IN ('2024-02-29', '2024-03-07')
    GROUP BY monitor_id, browser_version, country_code, device_type
), picks AS (
    SELECT monitor_id, []::VARCHAR[][] AS picked, 0::BIGINT AS loss FROM monitors
    UNION ALL
    SELECT monitor_id, list_append(picked, slice), sum(loss)::BIGINT
    FROM (
        SELECT monitor_id, picked, cells.loss, unnest(slices) AS slice
        FROM picks JOIN cells USING (monitor_id)
        WHERE len(picked) < 5 AND NOT list_has_any(slices, picked)
    )
    GROUP BY monitor_id, picked, slice
    HAVING sum(loss) > 0
    QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY sum(loss) DESC, slice[1], slice[2] NULLS FIRST) = 1
)
SELECT monitor_id, len(picked)::INT AS round_no, picked[-1][1] AS dimension_name, picked[-1][2] AS slice_value, loss
FROM picks
WHERE len(picked) > 0
