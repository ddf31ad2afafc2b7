"""Default values shared by the cleaners, feature builders and reports.

Every value here is only a default: each job takes it as a parameter.
"""

from __future__ import annotations

# Feature cutoff: ages are counted in whole days up to this instant.
DEFAULT_CUTOFF = "2025-07-16 00:00:00"

# Age given to a member with no event of a source when gaps are filled.
MISSING_AGE = 100000.0

# Page titles of the health topics the outreach programme cares about.
# Matching is exact: case, spaces and invisible characters all count.
HEALTH_TITLES = (
    "Healthy eating guide",
    "Mediterranean diet",
    "Restorative sleep tips",
    "Aerobic exercise",
    "Cardiometabolic health",
    "Weight management",
    "Stress reduction",
    "Sleep hygiene",
    "HbA1c targets",
    "Cardio workouts",
    "High-fiber meals",
    "Cholesterol friendly foods",
    "Hypertension basics",
    "Meditation guide",
    "Exercise routines",
    "Diabetes management",
    "Lowering blood pressure",
    "Strength training basics",
)

# Diagnosis codes named in the outreach brief: type 2 diabetes without
# complications, essential hypertension, dietary counselling.
BRIEF_CODES = ("E11.9", "I10", "Z71.3")

# The four raw tables a data set must hold, and the optional split table.
REQUIRED_TABLES = ("churn_labels", "claims", "web_visits", "app_usage")
SPLIT_TABLE = "member_split"

# Raw column layout of each table, in stored order, with its Spark type.
RAW_SCHEMAS = {
    "churn_labels": (
        ("member_id", "bigint"),
        ("signup_date", "string"),
        ("churn", "int"),
        ("outreach", "int"),
    ),
    "member_split": (("member_id", "bigint"), ("split", "string")),
    "claims": (
        ("member_id", "bigint"),
        ("icd_code", "string"),
        ("diagnosis_date", "string"),
    ),
    "web_visits": (
        ("member_id", "bigint"),
        ("url", "string"),
        ("title", "string"),
        ("description", "string"),
        ("timestamp", "string"),
    ),
    "app_usage": (
        ("member_id", "bigint"),
        ("event_type", "string"),
        ("timestamp", "string"),
    ),
}

# Short feature prefixes of the three event sources.
SOURCE_PREFIX = {"claims": "dx", "web_visits": "wv", "app_usage": "au"}

# Default length of the outreach list (members to contact) for top-n reports.
DEFAULT_TOP_N = 1600
