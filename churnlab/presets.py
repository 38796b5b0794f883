"""The bank's column lists, thresholds, rules and labels in one place."""

from __future__ import annotations

# The fourteen raw customer columns, in file order.
RAW_COLUMNS = [
    "RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender",
    "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
    "EstimatedSalary", "Exited",
]

# Load columns appended by the extract loader.
LOAD_COLUMNS = ["source_file", "extracted_at", "loaded_at"]

RECORD_COLUMNS = RAW_COLUMNS + LOAD_COLUMNS

# Columns that identify one delivered record.
RECORD_ID = ["source_file", "RowNumber", "CustomerId"]

TARGET = "Exited"
VALUE = "Balance"

# Placeholder key the source system uses for unmatched customers.
PLACEHOLDER_CUSTOMER_ID = 19999999999

NUMERIC_PROFILE_COLUMNS = [
    "CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary",
]
CONTINUOUS_COLUMNS = ["CreditScore", "Age", "Balance", "EstimatedSalary"]
TEXT_PROFILE_COLUMNS = ["Surname", "Geography", "Gender"]
CATEGORY_COLUMNS = [
    "Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember", "Tenure",
]
VALUE_COUNT_COLUMNS = [
    "Geography", "Gender", "Tenure", "NumOfProducts", "HasCrCard",
    "IsActiveMember", "Exited",
]
CORRELATION_COLUMNS = [
    "CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
    "IsActiveMember", "EstimatedSalary", "Exited",
]

# Quality rules. Each numeric rule is a predicate describing a bad value.
NOT_NULL_COLUMNS = ["RowNumber", "CustomerId", "Surname"]
ABT_NOT_NULL_COLUMNS = ["CustomerId"]
NUMERIC_RULES = [
    ("CreditScore", "<= 0"),
    ("Age", "<= 0"),
    ("Tenure", "< 0"),
    ("Balance", "< 0"),
    ("NumOfProducts", "< 0"),
    ("EstimatedSalary", "<= 0"),
]
# Date rules, keyed end column -> start column: the end must not precede the start.
DATE_RULES = [("loaded_at", "extracted_at")]

# Fixed outlier limits found by the 1.5 x IQR screen.
OUTLIER_LIMITS = [
    ("CreditScore", "<", 383.0),
    ("Age", ">", 62.0),
    ("NumOfProducts", ">", 3.5),
]

# Age groups: right-closed intervals (lower, upper] with their labels.
AGE_GROUPS = [(18, 30, "18-30"), (30, 40, "31-40"), (40, 50, "41-50"),
              (50, 60, "51-60"), (60, 100, "61+")]
# Tenure groups: left-closed intervals [lower, upper); None means no upper edge.
TENURE_GROUPS = [(0, 2, "0-1"), (2, 4, "2-3"), (4, 6, "4-5"), (6, 8, "6-7"),
                 (8, 10, "8-9"), (10, None, "10+")]
# Credit bands: right-closed (lower, upper]; None means no upper edge.
CREDIT_BANDS = [(0, 301, "very_low"), (301, 501, "low"), (501, 701, "good"),
                (701, None, "excellent")]
# Age bands: right-closed (lower, upper]; None means no upper edge.
AGE_BANDS = [(17, 25, "18_24"), (25, 35, "25_34"), (35, 45, "35_44"),
             (45, 55, "45_54"), (55, 65, "55_64"), (65, None, "65_More")]

CREDIT_QUINTILE_LABELS = ["very low", "low", "medium", "good", "excellent"]
BALANCE_GROUP_LABELS = ["Low", "Medium", "High", "Very High"]

# Thresholds of the analytical base table flags.
HIGH_CREDIT_SCORE = 721
SENIOR_AGE = 60
NEW_CUSTOMER_TENURE = 2

# Features dropped when the wide table is refined; the screen keeps
# is_zero_balance and is_multi_product_customer.
REFINE_DROPS = [
    "balance_zscore_geo", "salary_zscore_geo", "credit_balance_interaction",
    "credit_products_interaction", "products_per_year", "balance_per_product",
    "salary_per_product", "low_relationship_customer", "balance_vs_geo_avg",
    "salary_vs_geo_avg", "credit_score_vs_geo_avg",
]

# Model inputs that must be present for a row to be modelled.
MODEL_INPUTS = [
    "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance",
    "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
]
MODEL_REQUIRED = ["CustomerId", *MODEL_INPUTS, "Exited"]

MODEL_NAMES = ["logit_balanced_l2", "tree_entropy_d7", "forest_gini_70", "linear_svm_c4"]

# Spellings of countries and genders, without case and accents.
SPELLINGS = {
    "Surname": {},
    "Geography": {"France": ["france", "fr"], "Germany": ["germany", "de"], "Spain": ["spain", "espana", "es"]},
    "Gender": {"Female": ["female", "f"], "Male": ["male", "m"]},
}
