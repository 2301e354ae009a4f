"""Readmission models on the feature table: patient-level splits, encoding, class-weighted
training, evaluation, calibration and attributions, all on Spark ML."""
