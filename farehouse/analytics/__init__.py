"""Rider, driver and city analytics beyond the standard reports."""
