"""Fitted models: name matching, short-covering forecasts, holder segmentation and next-short candidates."""
