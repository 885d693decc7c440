"""Asking price models: home valuation, price forecasting and price cut risk."""
