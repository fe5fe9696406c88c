-- Every delivery, with the three ids if its body is a request.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document FROM queue_messages
), typed AS (
    SELECT *,
        json_type(document, '$.monitoringEvent.featureId') = 'VARCHAR'
        AND json_type(document, '$.monitoringEvent.platformId') = 'VARCHAR'
        AND json_type(document, '$.queryExecutionId') = 'VARCHAR' AS is_request
    FROM parsed
)
SELECT message_id, stage, sent_at, due_at,
    CASE WHEN is_request THEN document ->> '$.monitoringEvent.featureId' END AS feature_id,
    CASE WHEN is_request THEN document ->> '$.monitoringEvent.platformId' END AS platform_id,
    CASE WHEN is_request THEN document ->> '$.queryExecutionId' END AS execution_id
FROM typed
