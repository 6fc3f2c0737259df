"""Tariff, duration, tip, payment and demand models. All take labelled trips as stored in the silver layer."""
