"""Reports on the run logs of the Silver and Gold jobs."""
