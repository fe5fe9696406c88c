to_json({
    'monitoringEvent': {'featureId': feature_id, 'platformId': platform_id}, 'queryExecutionId': execution_id
})::VARCHAR
