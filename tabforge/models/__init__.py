"""Estimators that train on Spark, and the experiments that compare them.

Each estimator takes the names of its feature and label columns. Fitted regressors add
``prediction``; fitted binary classifiers add ``probability`` and ``predicted_label``. Rows with a
missing feature are excluded from training and receive null predictions.
"""
