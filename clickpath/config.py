"""Names and defaults shared by every module."""

# Event types written by the mobile app.
APP_OPEN = "app_open"
SEARCH_PRODUCT = "search_product"
VIEW_PRODUCT_DETAILS = "view_product_details"
PURCHASE = "purchase"
APP_CLOSE = "app_close"
EVENT_TYPES = (APP_OPEN, SEARCH_PRODUCT, VIEW_PRODUCT_DETAILS, PURCHASE, APP_CLOSE)

# Attribute keys read by attribution: opens carry the campaign and channel,
# purchase events carry the billing id.
CAMPAIGN_ID = "campaign_id"
CHANNEL_ID = "channel_id"
PURCHASE_ID = "purchase_id"
# Product views carry the product.
PRODUCT_ID = "product_id"

# Default number of campaigns in the top-campaigns report.
TOP_CAMPAIGNS_LIMIT = 10

# Width of the time chunks that split one user's history for ordered scans.
# A user's events are scanned chunk by chunk in parallel, so one very active
# user (a shared test device, a bot) never lands in a single task.
DEFAULT_CHUNK_SECONDS = 3600

# Table names inside a data folder.
APP_EVENTS = "app_events"
PURCHASE_RECORDS = "purchase_records"
ATTRIBUTED_PURCHASES = "attributed_purchases"
DEVICE_SIGN_INS = "device_sign_ins"
