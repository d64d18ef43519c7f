SELECT * EXCLUDE (quality_issues) FROM ${judged_batch_rows} WHERE quality_issues = ''
