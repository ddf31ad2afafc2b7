"""churnlift: churn and outreach-uplift analytics on Spark.

Clean raw member, claims, web and app tables; build per-member count and
recency features; fit an X-learner on Spark MLlib to estimate how much
outreach raises each member's chance of staying; rank members by that effect;
and evaluate rankings with Qini curves and coefficients.
"""

__version__ = "0.1.0"
