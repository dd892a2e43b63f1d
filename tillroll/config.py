"""Business constants of the retail analytics domain.

These values define the semantics of cleaning, segmentation, the strategy
matrix and the action playbook; results depend on them exactly.
"""

from __future__ import annotations

# Stock codes that are not products: postage, fees, adjustments, tests.
NON_PRODUCT_CODES = (
    "POST", "DOT", "M", "BANK CHARGES", "AMAZONFEE",
    "D", "C2", "PADS", "CRUK", "B",
    "TEST001", "TEST002", "S", "ADJUST",
)
# Stock-code prefix of gift vouchers, also not a product.
GIFT_CODE_PREFIX = "gift_"

# Warehouse notes written into the description field instead of a product text
# (compared after upper-casing and stripping).
ADMIN_DESCRIPTIONS = (
    "CHECK", "DAMAGED", "MISSING", "LOST", "BROKEN",
    "WET", "WATER DAMAGED", "AMAZON", "EBAY", "UPDATE",
    "MAILOUT", "SAMPLES", "SOLD AS SET ON DOTCOM", "SOLD AS 1",
    "FOUND", "FAULTY", "ADJUSTMENT", "RETURNED",
    "SMASHED", "CRACKED", "THROWN AWAY", "TEST",
)

# Lines at or above this quantity are flagged as bulk (wholesale) orders.
BULK_ORDER_QUANTITY = 1000
# Length of the forward-looking target window and the default snapshot offset.
TARGET_WINDOW_DAYS = 90
# Added to ratio denominators so that a zero base never divides by zero.
RATIO_EPSILON = 0.01
HOME_COUNTRY = "United Kingdom"

# Trailing windows (days before the snapshot) of the trend features.
TREND_WINDOWS = (30, 60, 90)

# Columns that are not model inputs: ids, raw categoricals, targets.
EXCLUDE_FROM_FEATURES = (
    "CustomerID", "primary_country", "RFM_score", "cluster_name",
    "target_revenue_90d", "target_orders_90d", "target_purchased_90d",
)
TARGET_COLUMNS = ("target_revenue_90d", "target_orders_90d", "target_purchased_90d")

# The nine RFM segment labels.
SEGMENT_LABELS = (
    "Champions", "Cannot Lose Them", "Loyal Customers", "New Customers",
    "Potential Loyalists", "At Risk", "Hibernating", "Lost", "Need Attention",
)

# Strategy and tactics per RFM segment (segment: strategy, tactics).
SEGMENT_ACTIONS = {
    "Champions": ("Reward & retain", "Loyalty program, early access, referral incentives"),
    "Loyal Customers": ("Grow share-of-wallet", "Cross-sell complementary products, slight upsell"),
    "Cannot Lose Them": ("Urgent personalized outreach", "Direct contact + meaningful incentive - high LTV at risk"),
    "At Risk": ("Win-back campaign", "Personalized email with discount on previously-purchased categories"),
    "Potential Loyalists": ("Build the habit", "Education content + free shipping on second order"),
    "New Customers": ("Welcome & Onboard", "Welcome series, first re-order nudge at day 21"),
    "Need Attention": ("Light re-engagement", "Generic newsletter, light promotions"),
    "Hibernating": ("Low-cost reactivation", "Generic reactivation email, low marketing spend"),
    "Lost": ("Likely write-off", "Minimal investment, exclude from paid acquisition retargeting"),
}

# K-Means cluster names, from most to least engaged.
CLUSTER_NAMES = ("Top-Tier", "Mid-Tier Active", "Mid-Tier Lapsing", "Low-Tier")

# Strategy quadrants of the CLV x churn-risk matrix.
QUADRANT_VIP = "1. VIP Retention"
QUADRANT_WIN_BACK = "2. Urgent Win-back"
QUADRANT_UPSELL = "3. Upsell Opportunity"
QUADRANT_LOW = "4. Low Priority"
QUADRANTS = (QUADRANT_VIP, QUADRANT_WIN_BACK, QUADRANT_UPSELL, QUADRANT_LOW)
CHURN_RISK_THRESHOLD = 0.5

# Contact-priority tier per quadrant (higher first).
QUADRANT_PRIORITY = {
    QUADRANT_WIN_BACK: 4,
    QUADRANT_VIP: 3,
    QUADRANT_UPSELL: 2,
    QUADRANT_LOW: 1,
}

# Action playbook per quadrant:
# (action_name, tactic, discount_pct, urgency, intervention_cost_gbp).
ACTION_PLAYBOOK = {
    QUADRANT_VIP: ("Reward & retain",
                   "Invite to loyalty program; early access to new arrivals", 0, "low", 5.0),
    QUADRANT_WIN_BACK: ("Urgent personalized win-back",
                        "Personal email + meaningful discount on a previously-loved category", 15, "high", 20.0),
    QUADRANT_UPSELL: ("Cross-sell to grow basket",
                      "Recommend complementary products at checkout/email", 5, "medium", 3.0),
    QUADRANT_LOW: ("Minimal investment", "Generic newsletter only", 0, "low", 0.5),
}

# Model hyper-parameters (boosted trees).
CLV_PARAMS = dict(rounds=300, depth=5, learning_rate=0.05, subsample=0.8,
                  colsample=0.8, min_rows_per_leaf=3, early_stop=20)
CHURN_PARAMS = dict(rounds=400, depth=5, learning_rate=0.05, subsample=0.8,
                    colsample=0.8, min_rows_per_leaf=3, early_stop=25)
SPLIT_SEED = 42
TEST_FRACTION = 0.2

# Market-basket defaults.
MIN_SUPPORT = 0.02
MIN_LIFT = 1.5
MAX_ITEMSET_SIZE = 3
BASKET_SIZE_QUANTILE = 0.95
MIN_PRODUCT_SHARE = 0.01
MIN_PRODUCT_INVOICES = 50
CROSS_SELL_PER_PRODUCT = 5
RECORD_PRODUCTS = 3
RECORD_DRIVERS = 3
RISK_DRIVERS = 5

# Request limits of the lookup answers.
TOP_DEFAULT_N, TOP_MAX_N = 20, 500
CROSS_SELL_DEFAULT_N, CROSS_SELL_MAX_N = 5, 20
