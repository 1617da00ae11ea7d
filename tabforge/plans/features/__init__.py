"""Training data preparation: features, labels, imputation, scaling, encoding and splits."""
