"""Clinical concept catalogue: the item ids, labels and word lists the study uses.

All values are overridable through function parameters; these are the defaults.
"""

from __future__ import annotations

# Laboratory item ids (labevents.itemid).
LAB_CREATININE = 50090
LAB_BILIRUBIN = 50170
LAB_INR = 50399
LAB_SODIUM = 50159
LAB_AUDIT = 50060  # unnamed laboratory item checked by the coverage audit

# Charted white-cell count items, selected by id for the first-day value.
WBC_ITEMS = (861, 1127, 1542, 4200)
# Charted sodium items.
SODIUM_ITEMS = (837, 1536, 3803)
# Charted (bedside) bilirubin items; an alternative to the laboratory value.
CHART_BILIRUBIN_ITEMS = (848, 1538)
# Ventilator pressure (PEEP) items.
PEEP_ITEMS = (505, 506)

# Recorded SOFA organ scores: output-column prefix and chart item id, in output order.
SOFA_ITEMS = (
    ("resp", 20002),
    ("hep", 20003),
    ("hema", 20004),
    ("cardpres", 20005),
    ("cardmap", 20006),
    ("neur", 20007),
    ("renal", 20008),
    ("total", 20009),
)
SOFA_TOTAL_ITEM = 20009
SOFA_DAYS = (1, 2, 3)

# Chart labels (matched exactly, case and blanks included) used by the SIRS alignment.
HEART_RATE_LABELS = ("Heart Rate",)
WBC_LABELS = ("WBC", "WBC   (4-11,000)", "WBC (4-11,000)", "WBC 4.0-11.0", "WhiteBloodC 4.0-11.0")
RESP_RATE_LABELS = ("Resp Rate", "Resp. Rate", "Respiratory Rate")
TEMPERATURE_LABELS = ("Temperature C",)
PACO2_LABELS = ("Arterial PaCO2",)

# The 30 medication dosing frequencies the cohort accepts, matched exactly (case and blanks matter).
ACCEPTED_FREQUENCIES = (
    "5X/D",
    "BID",
    "Q1-2H:PRN",
    "Q1H",
    "Q1H:PRN",
    "Q2-3H",
    "Q2-3H:PRN",
    "Q2-4H",
    "Q2-4H:PRN",
    "Q2H",
    "Q2H:PRN",
    "Q3-6H:PRN",
    "Q3H",
    "Q3H:PRN",
    "Q4-6H",
    "Q4H",
    "Q4H:PRN",
    "Q6-8H",
    "Q6-8H:PRN",
    "Q6H",
    "Q6H:PRN",
    "Q8H",
    "Q 8H",
    "Q8H:PRN",
    "QAM",
    "QD",
    "QID",
    "QID:PRN",
    "TID",
    "TID:PRN",
)

# Cohort rule constants.
COHORT_MEDICATION_TEXT = "lactulose"
COHORT_SERVICE = "MICU"
COHORT_AGE_GROUP = "adult"
COHORT_MIN_LOS_MINUTES = 72 * 60

# Plausibility limits for the implausible-vitals report.
HEART_RATE_LIMITS = (0.0, 300.0)  # flagged when <= low or > high
TEMPERATURE_C_LIMITS = (25.0, 45.0)  # flagged when < low or > high
