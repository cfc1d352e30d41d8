"""Rule tables that decide which value a record gets.

Each list is ordered: the first entry that matches wins.  They are plain data
so that a user with better historical knowledge can pass their own lists to
the operators in ``vitrine.operators.classify``.
"""

# Dynasty keywords for free-text dynasty names (Philadelphia profile), in
# matching order: keyword contained in the lower-cased text -> dynasty id.
PMA_DYNASTY_KEYWORDS = [
    ("northern and southern", 12), ("northern song", 22), ("southern song", 23),
    ("western han", 8), ("eastern han", 9), ("western zhou", 3), ("eastern zhou", 4),
    ("northern wei", 15), ("northern qi", 16), ("northern dynasties", 13),
    ("southern dynasties", 14), ("western jin", 11), ("warring states", 5),
    ("six dynasties", 10), ("five dynasties", 19), ("republican", 28), ("qing", 27),
    ("ming", 26), ("yuan", 25), ("song", 21), ("jin", 24), ("tang", 18), ("sui", 17),
    ("han", 7), ("liao", 20), ("zhou", 2), ("shang", 1), ("qin", 6),
]

# Misspelling corrected before keyword matching: (wrong, right).
PMA_DYNASTY_CORRECTIONS = [("northen", "northern")]

# Inclusive lower bounds of the year -> dynasty lookup, latest first.
YEAR_BOUNDS = [
    (1912, 28), (1644, 27), (1368, 26), (1271, 25), (1127, 23), (960, 22),
    (907, 19), (618, 18), (581, 17), (386, 13), (317, 14), (220, 10), (25, 9),
    (-206, 7), (-770, 4), (-1100, 3),
]

# Japanese and Korean era words; a hit means "not a Chinese dynasty", final.
ERA_VETO_WORDS = [
    "edo", "muromachi", "momoyama", "heian", "nara", "kamakura", "ashikaga", "kofun",
    "jomon", "yayoi", "meiji", "taisho", "showa", "heisei", "reiwa", "joseon", "goryeo",
]

# Era aliases tried after the dynasty dimension's own names, in order.
# A None id is a final "no dynasty".
ERA_ALIASES = [
    ("warring states", 4), ("spring and autumn", 4), ("eastern zhou", 4),
    ("western zhou", 3), ("three kingdoms", 10), ("neolithic", None),
    ("republic period", 28), ("republic of china", 28), ("chinese republic", 28),
]

# Material keyword groups -> artifact type, in matching order.
MATERIAL_TYPES = [
    ("Ceramics", ["porcelain", "ceramic", "stoneware", "earthenware", "pottery"]),
    ("Textiles", ["silk", "textile", "fabric", "embroidery", "tapestry", "satin", "linen", "cotton"]),
    ("Jade", ["jade", "nephrite"]),
    ("Lacquer", ["lacquer"]),
    ("Metalwork", ["bronze", "copper", "brass", "iron", "steel", "gold", "silver", "metal"]),
    ("Decorative Arts", ["wood", "bamboo", "ivory", "bone", "horn"]),
    ("Paintings", ["painting", "ink", "watercolor", "gouache", "oil"]),
    ("Glass", ["glass", "enamel"]),
    ("Paintings", ["paper", "scroll"]),
]
MATERIAL_DEFAULT_TYPE = "Decorative Arts"

# Leading date qualifiers removed before parsing a year.
MET_DATE_QUALIFIERS = ["ca.", "c.", "about"]
AAM_DATE_QUALIFIERS = ["ca.", "c.", "about", "approx.", "before"]

# Nationality words that end an artist display name when they follow white space.
NATIONALITIES = [
    "American", "British", "Burmese", "Cambodian", "Chinese", "Dutch", "Filipino",
    "Flemish", "French", "German", "Indian", "Indonesian", "Iranian", "Italian",
    "Japanese", "Korean", "Malaysian", "Mongolian", "Myanmar", "Nepalese", "Persian",
    "Thai", "Tibetan", "Vietnamese",
]
# Words (matched as prefixes) that start a life-date tail after a comma.
LIFE_DATE_WORDS = ["born", "active", "b.", "d.", "ca.", "approx", "circa"]

# Column length limits of the artifacts table, in characters.
ARTIFACT_LIMITS = [
    ("object_id", 100), ("title_zh", 500), ("title_en", 500), ("time_period", 200),
    ("type", 100), ("material", 200), ("dimensions", 200), ("detail_url", 500),
    ("image_url", 500), ("image_path", 500), ("credit_line", 300), ("accession_number", 100),
]
# Columns that must not be null in the artifacts table, in table order.
ARTIFACT_REQUIRED = ["object_id", "title_en", "museum_id", "detail_url", "image_url", "crawl_date"]
# Columns clipped to their limit before loading the Philadelphia catalogue.
PMA_CLIPPED = ["title_en", "time_period", "type", "material", "dimensions", "detail_url",
               "image_url", "credit_line", "accession_number"]

# Museum ids of the three sources.
MUSEUM_IDS = {"met": 1, "aam": 2, "pma": 3}
