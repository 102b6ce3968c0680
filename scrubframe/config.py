"""Domain constants of the cleaning rules.

Every value here defines results: changing one changes what the cleaning jobs return. They are
kept as plain data so the operators stay generic and a team can run them on other datasets by
passing their own configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ---------------------------------------------------------------------------------------------
# Café sales
# ---------------------------------------------------------------------------------------------

# Placeholder tokens the point-of-sale export writes instead of a value; compared ignoring case
# and trailing spaces.
SALES_SENTINELS = ("ERROR", "UNKNOWN")

# Raw text columns of a café transaction, in export order.
SALES_TEXT_COLUMNS = (
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)

SALES_NUMERIC_COLUMNS = ("quantity", "price_per_unit", "total_spent")

# The menu: item name and its fixed unit price.
MENU = (
    ("Cookie", 1.0),
    ("Tea", 1.5),
    ("Coffee", 2.0),
    ("Cake", 3.0),
    ("Juice", 3.0),
    ("Smoothie", 4.0),
    ("Sandwich", 4.0),
    ("Salad", 5.0),
)

# Label given to a transaction with no item, by its unit price. Prices shared by two menu items
# get a combined label; 2.9 is the fallback price for rows with nothing to go on.
PRICE_LABELS = (
    (1.0, "Cookie"),
    (1.5, "Tea"),
    (2.0, "Coffee"),
    (2.9, "AVGpro"),
    (3.0, "JuORCa"),
    (4.0, "SmORSa"),
    (5.0, "Salad"),
)

# Unit price used when neither the menu, the amounts nor the recorded price give one.
DEFAULT_PRICE = 2.9
# Quantity used when neither the recorded quantity nor total / price give one.
DEFAULT_QUANTITY = 1.0
# Placeholder for a missing payment method or location.
MISSING_CATEGORY = "N/A"
# Placeholder for a missing transaction date.
MISSING_DATE = "2025-01-01"
# The monthly report leaves out this incomplete month.
INCOMPLETE_MONTHS = ("2025-01",)


@dataclass(frozen=True)
class SalesConfig:
    sentinels: tuple = SALES_SENTINELS
    menu: tuple = MENU
    price_labels: tuple = PRICE_LABELS
    default_price: float = DEFAULT_PRICE
    default_quantity: float = DEFAULT_QUANTITY
    missing_category: str = MISSING_CATEGORY
    missing_date: str = MISSING_DATE


# ---------------------------------------------------------------------------------------------
# Job postings
# ---------------------------------------------------------------------------------------------

# Placeholder tokens of the scraper, compared ignoring case and trailing spaces.
NO_VALUE = ("-1",)
NO_VALUE_OR_UNKNOWN = ("-1", "Unknown")

# Home-country label for a two-character headquarters region (spelled as the cleaned table shows it).
HOME_COUNTRY = "United state"

# Title normalisation: characters turned into spaces, then ordered literal replacements.
TITLE_PUNCTUATION = "-,./()–"
TITLE_REPLACEMENTS = (
    ("senior", "sr"),
    (" iii", " sr"),
    (" ii", " mid"),
    (" i ", " jr "),
    (" 1 ", " jr "),
)

# Seniority rules: (field, substrings, label), first match wins. Field "title" is the normalised
# title, "description" the lower-cased description. Spaces inside the substrings are significant.
LEVEL_RULES = (
    ("title", ("chief", "executive", "officer", "vp", "head", "director", "manager "), "Manager / Director"),
    ("title", ("lead ", "principal", "staff", "architect", "expert", "technical specialist"), "Lead / Principal"),
    ("title", ("senior", "sr", "iii", " iv"), "Senior"),
    ("title", ("intern ", "entry", "junior", "jr", "associate", "early career", "assistant"), "Entry / junior"),
    ("description", ("chief ", "executive ", "officer ", "vp", "head ", "director ", "manager "), "Manager / Director"),
    ("description", ("lead ", "principal ", "staff ", "architect ", "expert ", "technical specialist"), "Lead / Principal"),
    ("description", ("senior", "sr ", "iii", " iv"), "Senior"),
    ("description", ("intern ", "entry ", "junior", " jr ", "associate ", "early career", "assistant"), "Entry / junior"),
)
DEFAULT_LEVEL = "Mid-Level"

# Role rules on the normalised title, first match wins; no match leaves the role NULL.
ROLE_RULES = (
    ("title", ("machine learning", "ml", "ai", "deep learning", "nlp", "computer vision"), "ML / AI Engineer or Scientist / Director"),
    ("title", ("applied scientist", "data scientist", "data scienc", "predictive", "analytics practitioner", "decision scientist"), "Data Scientist / Applied Scientist"),
    ("title", ("data engineer", "data architect", "data integration", "data model", "data pipeline", "etl", "database", "engineer"), "Data Engineer"),
    ("title", ("data analyst", "analytics", " bi", "business intelligence", "reporting", "insights"), "Data Analyst"),
    ("title", ("research", "scientist", "r&d", "investigator", "biomedical", "clinical", "molecular", "statistical"), "Research / Scientific"),
    ("title", ("software", "developer"), "Software / Engineering"),
    ("title", ("manager", "director", "vp", "chief", "head", "officer", "executive"), "Executive / Management"),
)
ROLE_LABELS = tuple(label for _, _, label in ROLE_RULES)

# Tracked skills: (substring searched in the lower-cased description, name written in the list),
# in output order.
SKILLS = (
    ("python", "python"),
    ("excel", "excel"),
    ("aws", "aws"),
    ("spark", "spark"),
    ("hadoop", "hadoop"),
    ("big data", "big-data"),
    ("tableau", "tableau"),
)
SKILL_SEPARATOR = " - "
SKILL_NAMES = tuple(name for _, name in SKILLS)

# Columns of the cleaned postings table, in output order.
CLEANED_POSTING_COLUMNS = (
    "job_title",
    "job_role",
    "job_level",
    "job_requirements",
    "min_salary",
    "max_salary",
    "salary_estimation_method",
    "company_name",
    "company_rating",
    "location_city",
    "location_state",
    "hq_country",
    "hq_state",
    "hq_city",
    "company_size",
    "founded_year",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue_usd",
    "competitors",
    "job_description",
)

# Columns of the cleaned postings that keep NULL instead of the display placeholder.
POSTING_COLUMNS_KEPT_NULL = (
    "job_title",
    "job_role",
    "job_level",
    "min_salary",
    "max_salary",
    "salary_estimation_method",
    "company_name",
    "location_city",
    "job_description",
)


@dataclass(frozen=True)
class PostingsConfig:
    level_rules: tuple = LEVEL_RULES
    default_level: str = DEFAULT_LEVEL
    role_rules: tuple = ROLE_RULES
    skills: tuple = SKILLS
    home_country: str = HOME_COUNTRY
    display_token: str = MISSING_CATEGORY
    kept_null: tuple = field(default=POSTING_COLUMNS_KEPT_NULL)
