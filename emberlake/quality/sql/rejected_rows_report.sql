SELECT incident_id, source_system, quality_issues
FROM ${tag_quality_issues}
WHERE quality_issues <> ''
