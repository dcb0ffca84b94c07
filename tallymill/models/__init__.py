"""Models for imputation and prediction. Training and scoring both run on Spark."""
