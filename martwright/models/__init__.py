"""Prediction and segmentation models, trained with Spark ML on full tables."""
