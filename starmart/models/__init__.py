"""Sales estimators and models: sketches, segmentation, market basket analysis, forecasting and account linkage."""
