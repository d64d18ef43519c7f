SELECT * EXCLUDE (line_no, cells, quality_issues) FROM ${judged_extract}
