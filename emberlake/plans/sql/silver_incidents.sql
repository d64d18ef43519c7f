WITH bronze AS ${valid_incidents}
SELECT * FROM ${with_report_fields}
