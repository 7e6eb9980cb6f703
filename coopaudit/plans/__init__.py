"""The reports: audits, reviews, views and analytics, one function per report.

Every report function takes a :class:`~coopaudit.sources.Tables` catalog plus keyword
parameters with the review's defaults, and returns a lazy DataFrame with a fixed schema.
"""
