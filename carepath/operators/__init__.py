"""DataFrame -> DataFrame building blocks of the cohort, feature and report jobs."""
