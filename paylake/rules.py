"""Business vocabularies, rates and mappings used by the silver and gold rules.

They are plain data so a caller can pass other values to the operators.
"""

from __future__ import annotations

from decimal import Decimal

# Payment methods accepted for customers and transactions.
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "APPLE_PAY", "GOOGLE_PAY", "BANK_TRANSFER")

# Customer account statuses kept as they are; anything else becomes UNKNOWN.
CUSTOMER_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")

# Merchant account statuses and risk levels that pass validation.
MERCHANT_STATUSES = ("ACTIVE", "SUSPENDED", "PENDING")
MERCHANT_RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")

# Processing tiers kept as they are; anything else becomes STANDARD.
PROCESSING_TIERS = ("PREMIUM", "STANDARD", "BASIC")
DEFAULT_TIER = "STANDARD"

# Customer numeric ranges (inclusive) and the merchant category code range.
AGE_RANGE = (18, 100)
RISK_RANGE = (100, 850)
MCC_RANGE = (5000, 5999)

# Rates that convert a transaction amount in its own currency to AUD.
FX_RATES_TO_AUD = {
    "USD": Decimal("1.53"),
    "EUR": Decimal("1.65"),
    "GBP": Decimal("1.90"),
    "JPY": Decimal("0.013"),
    "CAD": Decimal("1.12"),
    "AUD": Decimal("1.00"),
}
CURRENCIES = tuple(FX_RATES_TO_AUD)

# Transaction statuses and the failure category each one maps to.
FAILURE_CATEGORY = {
    "APPROVED": "NONE",
    "DECLINED": "DECLINED",
    "TIMED_OUT": "TIMEOUT",
    "FRAUD_DETECTED": "FRAUD",
    "ERROR": "SYSTEM_ERROR",
}
TRANSACTION_STATUSES = tuple(FAILURE_CATEGORY)
APPROVED = "APPROVED"
FRAUD_DETECTED = "FRAUD_DETECTED"

# Log event types kept as they are; anything else becomes OTHER.
LOG_EVENT_TYPES = ("TRANSACTION_START", "VALIDATION", "PROCESSING", "COMPLETION", "ERROR", "FRAUD_DETECTION")
NO_VALUE = "NONE"
FRAUD_DETECTION_EVENT = "FRAUD_DETECTION"
# Message text the log rollup ignores when picking the last error message.
NO_ERROR_MESSAGE = "No error message"

# Readable country names for two-letter codes on the dashboard.
COUNTRY_NAMES = {
    "AU": "Australia",
    "US": "United States",
    "UK": "United Kingdom",
    "GB": "United Kingdom",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "BR": "Brazil",
    "IN": "India",
    "JP": "Japan",
    "SG": "Singapore",
}

# Validation labels of the gold orphan checks.
PASS_LABEL = "✓ PASS"
FAIL_LABEL = "✗ FAIL"

# Lookback windows offered on the dashboard, in days.
LOOKBACK_DAYS = (30, 90, 180, 365)
