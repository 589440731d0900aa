"""School-name reconciliation rules and device classifiers.

Four sources spell every school differently: the inventory export
("H.D. COOKE ES"), the enrollment audit ("H.D. Cooke Elementary School"), the
at-risk budget ("H.D. Cooke ES") and the staff list ("Cooke ES").  Each source
has its own rule chain that reduces a name to one shared join key.  The
chains, token lists and classifiers below are data; ``school_keys.py`` turns
them into Spark Column expressions.

Every substring rule is case-sensitive and applied after lower-casing, one
left-to-right pass per step, and steps run in the order listed.
"""

from __future__ import annotations

# --- inventory: display name ------------------------------------------------

# Level abbreviations expanded into the display name, one pass each, in order.
# The leading space is significant, so " estate" also changes.
INVENTORY_LEVEL_EXPANSIONS = [
    (" es", " elementary school"),
    (" ms", " middle school"),
    (" hs", " high school"),
    (" ec", " education campus"),
]

# Whole display names that are another spelling of one campus.
INVENTORY_NAME_ALIASES = {
    "bilingual school-oyster campus": "oyster-adams bilingual school",
    "bilingual school- adams campus": "oyster-adams bilingual school",
}

# --- shared steps -----------------------------------------------------------

# The four spelled-out level phrases removed from a name to form its key.
LEVEL_PHRASES = [" middle school", " high school", " elementary school", " education campus"]

# Protects this campus name from the cut at "@" that follows.
FRANCIS_STEVENS_FIX = (" @ francis-stevens", " francis-stevens")

# A key ends before the first of these characters.
CUT_CHARS = ",@("

# --- inventory: join key ----------------------------------------------------

# Deleted in the same pass as the cut at CUT_CHARS.
INVENTORY_KEY_TOKENS = [" alternative", "h.", "d. "]

# --- enrollment audit -------------------------------------------------------

ENROLLMENT_KEY_TOKENS = ["benjamin ", "duke ", " college preparatory", "woodrow ", " i.", " c.", "h.", "d."]

# --- at-risk budget ---------------------------------------------------------

BUDGET_KEY_TOKENS = [
    " es", " ms", " hs", " ec", " education campus", "benjamin ", " middle school",
    "college preparatory high school", " sec", "h.", "d.", " alternative",
]

# Replaced one after another, after the cut.
BUDGET_KEY_REPLACEMENTS = [
    ("cap hill montessori", "capitol hill montessori school"),
    ("oyster-adams bilingual", "oyster-adams bilingual school"),
    (" ace", " architecture"),
]

# --- staff list -------------------------------------------------------------

STAFF_KEY_TOKENS = [" es", " ms", " hs", " ec", " shs", " benjamin ", " jhs", "college prep", "h.", "d."]

# Whole-value aliases applied before the final trim, so a leftover trailing
# space defeats them.  "francis stevens ec" never matches, because " ec" has
# already been deleted; it is kept as written.
STAFF_ALIASES = {
    "amidon": "amidon-bowen",
    "capitol hill montessori@logan": "capitol hill montessori school",
    "duke ellington school of arts": "ellington school of the arts",
    "eliot": "eliot-hine",
    "hyde": "hyde-addison",
    "king, ml": "king",
    "lasalle": "lasalle-backus",
    "luke c. moore academy": "luke moore",
    "oyster - adams billingual s": "oyster-adams bilingual school",
    "phelps": "phelps architecture",
    "reed marie lc": "marie reed",
    "ronald brown": "ron brown",
    "school w/out walls": "school without walls",
    "school within school @ goding": "school-within-school",
    "stuart hobson": "stuart-hobson",
    "webb - wheatley": "wheatley",
    "wilson j.o.": "j.o. wilson",
    "harris c.w.": "c.w. harris",
    "francis stevens ec": "school without walls francis-stevens",
}

# --- classifiers ------------------------------------------------------------

# School level guessed from the lower-cased inventory site name; first match
# wins, anything else is "other".
LEVEL_PATTERNS = [
    ("elementary", [" es"]),
    ("middle", [" ms", " middle school"]),
    ("high", [" hs"]),
    ("education campus", [" ec"]),
]
LEVEL_DEFAULT = "other"

# Year a school got a new building or a full modernization, matched as a
# substring of the school key; first match wins.  New buildings first, then
# modernizations, as the reference lists them.
BUILDING_YEARS = [
    ("macfarland", 2016), ("brookland", 2015), ("river terrace", 2015), ("van ness", 2015),
    ("ron brown", 2016),
    ("ballou", 2015), ("cardozo", 2013), ("cleveland", 2015), ("deal", 2014), ("dunbar", 2013),
    ("ellington", 2017), ("hearst", 2015), ("lafayette", 2015), ("mann", 2015),
    ("marie reed", 2017), ("mckinley", 2014), ("payne", 2016), ("powell", 2016),
    ("roosevelt", 2017), ("stanton", 2016), ("stuart-hobson", 2015), ("turner", 2013),
    ("watkins", 2017),
]

# Upper-case room keywords that mark a room as not a classroom.  "CLINC" is
# spelled so in the reference and does not match "CLINIC".
NON_CLASSROOM_KEYWORDS = [
    "OFFICE", "STORAGE", "PRINCIPAL", "MANAGER", "TEACHER", "LOUNGE", "CLOSET", "CLINC",
    "BOILER", "DESK", "NURSE", "KITCHEN", "CUSTODIA", "PSYCHOLOGIST", "SOCIAL WORKER",
    "VAULT", "SUPPLY ROOM", "SUITE",
]

# School keys of sites that are not schools; their devices are dropped.
EXCLUDED_SITE_KEYS = ["c.o.i.c.e. academy", "warehouse", "youth services center"]

# Official levels kept in the device fact.
KEPT_LEVELS = ["Elementary", "Middle", "High", "Education Campus"]

# Device group to report class.  Other groups belong to no class.
ASSET_CLASSES = {
    "TABLET/IPAD": "ipad",
    "LAPTOP": "laptop",
    "DESKTOP": "desktop",
    "WHITEBOARD (INTERACTIVE)": "whiteboard",
    "PROJECTOR (LCD)": "projector",
}

# Groups reported in the age and completeness reports.
AGE_REPORT_GROUPS = ["LAPTOP", "DESKTOP"]

# Date cutoffs of the "over three years" and "over four years" flags.
OVER3_CUTOFF = "2015-01-01"
OVER4_CUTOFF = "2014-01-01"

# Budget year whose at-risk share and level feed the fact.
AT_RISK_YEAR = 2018
# Schools with this many students or fewer are left out.
MIN_ENROLLMENT_EXCLUSIVE = 100
# The district's own agency name in the enrollment audit of these tables.
DEFAULT_AGENCY = "Capital City Public Schools"
