SELECT * EXCLUDE (row_issues) FROM ${judged_incidents}
