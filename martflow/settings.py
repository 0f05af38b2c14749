"""Defaults shared by the jobs: names, codes, window and join sizes."""

# Database whose changes are business data; other databases in the feed are ignored.
DATABASE = "shop_oltp"

# Prefix the change capture tool puts on the type of snapshot (backfill) rows.
BOOTSTRAP_PREFIX = "bootstrap-"

# Summary windows and lateness.
WINDOW_SECONDS = 5
WATERMARK_DELAY_SECONDS = 3

# Time bounds of the two-sided joins, in seconds.
ORDER_JOIN_BOUND = 5
CANCEL_JOIN_BOUND = 1810
PAYMENT_JOIN_BOUND = 1820
REFUND_JOIN_BOUND = 5

# Order status codes: cancelled, refund requested, refunded.
STATUS_CANCELLED = "1003"
STATUS_REFUNDING = "1005"
STATUS_REFUNDED = "1006"

# Returning user: a login this many calendar days or more after the previous login day.
RETURN_GAP_DAYS = 8

# Catalogue tables of the change feed that back the dimension lookups.
CATALOGUE_TABLES = (
    "sku_info", "spu_info", "base_trademark", "base_category1",
    "base_category2", "base_category3", "base_province",
)

# Text format of window bounds.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
