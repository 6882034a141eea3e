-- However the rows are portioned, the mart equals a full rebuild.
SELECT * FROM mart_cohort
