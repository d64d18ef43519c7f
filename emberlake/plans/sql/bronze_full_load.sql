SELECT * EXCLUDE (file_name, line_no, cells, quality_issues),
    if(quality_issues = '', 'bronze', 'quarantine') AS destination, quality_issues
FROM ${judged_extract}
