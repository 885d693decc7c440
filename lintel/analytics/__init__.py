"""Market reports: prices, trends, supply, valuation and duplicate listings."""
