"""Model evaluation metrics for DataFrames of labels and predictions.

Every metric accepts ``by`` grouping columns, so one job can evaluate any number of runs and models.
"""
