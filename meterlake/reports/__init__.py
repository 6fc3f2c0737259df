"""Exact revenue and demand reports. They take labelled trips in the silver schema and use only valid trips."""
