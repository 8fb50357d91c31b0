"""Names that define the propensity model: features, target and encodings."""

# Target column: does the customer hold a credit-card account (1) or not (0).
TARGET = "cc_acct_ind"

# The 23 model inputs, in model order.
FEATURES = [
    "income_bins", "age_bins", "tot_cust_years", "tot_children",
    "female_ind", "single_ind", "married_ind", "separated_ind",
    "ca_resident_ind", "ny_resident_ind", "tx_resident_ind", "il_resident_ind",
    "az_resident_ind", "oh_resident_ind", "sv_acct_ind",
    "ck_avg_bal", "sv_avg_bal", "ck_avg_tran_amt", "cc_avg_tran_amt",
    "q1_trans_cnt", "q2_trans_cnt", "q3_trans_cnt", "q4_trans_cnt",
]

# Model inputs profiled as categories rather than as continuous values.
CATEGORICAL_FEATURES = [
    "female_ind", "single_ind", "married_ind", "separated_ind",
    "ca_resident_ind", "ny_resident_ind", "tx_resident_ind",
]

CONTINUOUS_FEATURES = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]

# Display labels of the target's values in profiles.
TARGET_LABELS = {0: "false", 1: "true"}

INTERCEPT = "(Intercept)"

# One-hot encodings of customer demographics: input value -> flag column.
GENDER_FLAGS = {"M": "male_ind", "F": "female_ind"}
MARITAL_FLAGS = {1: "single_ind", 2: "married_ind", 3: "separated_ind", 4: "widower_ind"}
STATE_FLAGS = {
    "CA": "ca_resident_ind", "NY": "ny_resident_ind", "TX": "tx_resident_ind",
    "IL": "il_resident_ind", "AZ": "az_resident_ind", "OH": "oh_resident_ind",
}
# State codes kept by the recode; every other value becomes OTHER_STATE.
KEPT_STATES = ["CA", "NY", "TX", "OH", "AZ", "IL"]
OTHER_STATE = "OTHER"

# Equal-width bin counts of the binned demographics.
INCOME_BINS = 100
AGE_BINS = 10

# Columns of the feature table, in order.
FEATURE_TABLE_COLUMNS = [
    "cust_id", "income_bins", "age_bins", "tot_cust_years", "tot_children",
    "female_ind", "single_ind", "married_ind", "separated_ind", "state_code",
    "ca_resident_ind", "ny_resident_ind", "tx_resident_ind", "il_resident_ind",
    "az_resident_ind", "oh_resident_ind",
    "ck_acct_ind", "sv_acct_ind", "cc_acct_ind",
    "ck_avg_bal", "sv_avg_bal", "cc_avg_bal",
    "ck_avg_tran_amt", "sv_avg_tran_amt", "cc_avg_tran_amt",
    "q1_trans_cnt", "q2_trans_cnt", "q3_trans_cnt", "q4_trans_cnt",
]

# Near-dependency report thresholds (condition index, variance proportion).
COND_INDEX_THRESHOLD = 25.0
VARIANCE_PROP_THRESHOLD = 0.5
