"""Lookup values and bands used to label hospitals, places and measures.

Ordered lists are first-match-wins.  The values are the published labels of
the hospital cost and quality marts and must stay exactly as written.
"""

from __future__ import annotations

# Hospital ownership: substrings of the upper-cased ownership text -> label, first match wins.
OWNERSHIP_RULES = [
    (("GOVERNMENT", "FEDERAL", "STATE", "LOCAL"), "Government"),
    (("PROPRIETARY", "PROFIT"), "Proprietary"),
    (("VOLUNTARY", "NON-PROFIT", "NONPROFIT"), "Voluntary non-profit"),
    (("PHYSICIAN",), "Physician"),
    (("TRIBAL",), "Tribal"),
]
OWNERSHIP_DEFAULT = "Unknown"

# Corrected ownership order: non-profit tested before the PROFIT substring.
OWNERSHIP_RULES_CORRECTED = [
    (("GOVERNMENT", "FEDERAL", "STATE", "LOCAL"), "Government"),
    (("VOLUNTARY", "NON-PROFIT", "NONPROFIT"), "Voluntary non-profit"),
    (("PROPRIETARY", "PROFIT"), "Proprietary"),
    (("PHYSICIAN",), "Physician"),
    (("TRIBAL",), "Tribal"),
]

OWNERSHIP_LABELS = ["Government", "Proprietary", "Voluntary non-profit", "Physician", "Tribal", "Unknown"]

# Readmission measure category: case-sensitive substrings of the measure name -> label.
MEASURE_CATEGORY_RULES = [
    (("AMI",), "Acute Myocardial Infarction"),
    (("HF",), "Heart Failure"),
    (("PN",), "Pneumonia"),
    (("COPD",), "COPD"),
    (("CABG",), "Coronary Artery Bypass Graft"),
    (("THA", "TKA"), "Hip/Knee Replacement"),
]
MEASURE_CATEGORY_DEFAULT = "Other"

# DRG category from the first two characters of the code read as a number:
# (low, high, label), inclusive bands; anything else is Other.
DRG_CATEGORY_BANDS = [
    (1, 9, "Pre-Major Diagnostic Categories"),
    (10, 39, "Nervous System"),
    (40, 57, "Eye"),
    (58, 99, "Ear, Nose, Mouth & Throat"),
]
DRG_CATEGORY_DEFAULT = "Other"
DRG_CATEGORY_PREFIX = 2

# Rural-urban commuting area code -> class.
RUCA_CLASSES = [
    ((1, 2, 3), "Urban"),
    ((4, 5, 6), "Large Rural"),
    ((7, 8, 9), "Small Rural"),
    ((10,), "Remote Rural"),
]
RUCA_DEFAULT = "Unknown"
URBAN_RURAL_LABELS = ["Urban", "Large Rural", "Small Rural", "Remote Rural", "Unknown"]

# Census region and division of each state, as the marts label them
# (region, division, states).  Unlisted states are Other for both.
CENSUS_DIVISIONS = [
    ("Northeast", "New England", ("CT", "MA", "ME", "NH", "RI", "VT")),
    ("Northeast", "Middle Atlantic", ("NJ", "NY", "PA")),
    ("Midwest", "East North Central", ("IL", "IN", "MI", "OH", "WI")),
    ("Midwest", "West North Central", ("IA", "KS", "MN", "MO", "ND", "NE", "SD")),
    ("South", "East South Central", ("DC", "DE", "KY", "MD", "TN", "VA", "WV")),
    ("South", "South Atlantic", ("AL", "FL", "GA", "MS", "NC", "SC")),
    ("South", "West South Central", ("AR", "LA", "OK", "TX")),
    ("West", "Mountain", ("AZ", "CO", "ID", "MT", "NM", "NV", "UT", "WY")),
    ("West", "Pacific", ("AK", "CA", "HI", "OR", "WA")),
]

# Census divisions with the southern states where the census bureau puts them.
CENSUS_DIVISIONS_CORRECTED = [
    ("Northeast", "New England", ("CT", "MA", "ME", "NH", "RI", "VT")),
    ("Northeast", "Middle Atlantic", ("NJ", "NY", "PA")),
    ("Midwest", "East North Central", ("IL", "IN", "MI", "OH", "WI")),
    ("Midwest", "West North Central", ("IA", "KS", "MN", "MO", "ND", "NE", "SD")),
    ("South", "South Atlantic", ("DC", "DE", "FL", "GA", "MD", "NC", "SC", "VA", "WV")),
    ("South", "East South Central", ("AL", "KY", "MS", "TN")),
    ("South", "West South Central", ("AR", "LA", "OK", "TX")),
    ("West", "Mountain", ("AZ", "CO", "ID", "MT", "NM", "NV", "UT", "WY")),
    ("West", "Pacific", ("AK", "CA", "HI", "OR", "WA")),
]
CENSUS_DEFAULT = "Other"

# Readmission performance against expectation, on the excess readmission ratio.
PERFORMANCE_UNKNOWN = "Unknown"

# Readmission tier on the excess ratio: (upper bound exclusive, label); else the last label.
TIER_BANDS = [(0.9, "Excellent"), (1.0, "Good"), (1.1, "Average")]
TIER_DEFAULT = "Needs Improvement"

# Validation scorecard level and advice: (lower bound inclusive, label); else the default.
SCORE_LEVELS = [(95.0, "EXCELLENT"), (90.0, "GOOD"), (80.0, "ACCEPTABLE")]
SCORE_LEVEL_DEFAULT = "NEEDS IMPROVEMENT"
SCORE_ADVICE = [(95.0, "OK"), (90.0, "WARN")]
SCORE_ADVICE_DEFAULT = "ERROR"

# Check category from the check type: substrings -> category, first match wins.
CHECK_CATEGORY_RULES = [
    (("null",), "completeness"),
    (("unique",), "uniqueness"),
    (("between", "in_set"), "validity"),
]
CHECK_CATEGORY_DEFAULT = "consistency"
CHECK_CATEGORIES = ["completeness", "uniqueness", "validity", "consistency"]

# Placeholder a surrogate key writes for a NULL part.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Upper bound on a repaired mean covered charge, and on a markup ratio.
CHARGE_CAP = "9999999.00"
MARKUP_CAP = 100.0

# Open end of a dimension row's validity.
OPEN_END = "9999-12-31 00:00:00"

# Default calendar range of the date dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2023-12-31"
