"""Models trained on purchase history: segments, churn, recommendations, forecasts and misuse."""
