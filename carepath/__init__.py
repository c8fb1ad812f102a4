"""carepath: hospital-encounter analytics on Spark.

Loads encounters, diagnoses and bedside readings, finds 30-day readmissions,
summarizes each stay's final 24 hours of vitals, publishes one analyst table
with a row per non-elective stay, and checks that table's quality. Every job
is a composition of DataFrame transformations that Spark plans and runs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
