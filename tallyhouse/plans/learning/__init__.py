"""Models trained on the clean orders: segmentation, a forecast and two predictors."""
