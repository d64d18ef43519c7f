SELECT DISTINCT * EXCLUDE (row_issues, quality_issues),
    if(row_issues = '', 'accepted', 'quarantine') AS destination, row_issues AS quality_issues
FROM ${judged_incidents}
