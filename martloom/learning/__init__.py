"""Machine learning models for churn, revenue forecasting, buyer segmentation, ad conversions and media mix."""
