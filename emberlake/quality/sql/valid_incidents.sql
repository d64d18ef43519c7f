SELECT * EXCLUDE (quality_issues) FROM ${tag_quality_issues} WHERE quality_issues = ''
