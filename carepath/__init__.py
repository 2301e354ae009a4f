"""carepath: readmission cohorts and per-admission features from hospital records, on Spark.

The package turns longitudinal hospital tables (patients, admissions, coded diagnoses, lab
results, prescriptions and code crosswalks) into a labelled cohort of diabetic admissions and a
model-ready feature table, plus data-quality reports, models and streaming upkeep of both.

Layout:
    sources    declared schemas, readers and Parquet sinks
    functions  column expressions (code cleaning, the diabetes rule, day counts, concept sets)
    operators  DataFrame -> DataFrame building blocks (cohort, codes, labs, features, audits)
    models     patient-level splits, encoding, training, calibration and attributions
    streaming  incremental upkeep of the cohort and of last lab values
    plans      one function per named job, taking (spark, data_dir)
    cli        command-line entry points
"""

__version__ = "0.1.0"
