"""Column names shared across the library's tables."""

CUSTOMER = "customer_id"
PRODUCT = "product_id"
PAIR_KEYS = [CUSTOMER, PRODUCT]

# Transactions
INVOICE = "invoice_id"
BASKET = "products"
PURCHASED_AT = "purchased_at"
RECEIVED_AT = "received_at"

# Recommendation requests
REQUEST = "request_id"
REQUESTED_AT = "requested_at"

# The three training targets, and a generic alias for the selected one
COUNT = "purchase_count"
DUMMY = "purchase_dummy"
SCALED = "scaled_purchase_freq"
TARGETS = (COUNT, DUMMY, SCALED)
VALUE = "value"

# Product-to-product tables
PRODUCT_A = "product_a"
PRODUCT_B = "product_b"
SIMILAR = "similar_id"
SIMILARITY = "similarity"
SUPPORT = "support"

# Model output
BUYERS = "buyers"
PREDICTION = "prediction"
SCORE = "score"
RANK = "rank"
RECOMMENDED_PRODUCTS = "recommended_products"
