"""Analytics beyond the standard reports.

These read the source tables because they need ids and exact timestamps that the star schema omits.
"""
