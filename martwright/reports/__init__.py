"""Standard reports on sales, delivery, satisfaction, the marketing funnel and data quality.

Each report takes a mart, so it can run on the stored warehouse or directly on the sources. Omitted
filters are not applied. Missing or unmatched labels are reported as 'unknown'.
"""
