SELECT * FROM fct_cohort_retention
