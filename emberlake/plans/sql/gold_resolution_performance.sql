WITH silver AS ${silver_incidents}
SELECT * FROM ${daily_resolution}
