"""sessionlens: clickstream and customer-value analytics on Spark.

Raw web-analytics session exports go in; clean session tables, funnels,
cohorts, churn labels, leakage-safe fold features, lifetime-value
forecasts, customer segments and campaign economics come out.  Every step
is a DataFrame-to-DataFrame function so jobs compose and Catalyst plans the
whole chain.
"""

__version__ = "0.1.0"
