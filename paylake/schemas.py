"""Declared bronze schemas and the column orders of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER = _schema(
    ("customer_id", _L),
    ("customer_age", _L),
    ("customer_country", _S),
    ("primary_payment_method", _S),
    ("account_status", _S),
    ("risk_score", _L),
    ("uses_twofactor_auth", _B),
    ("account_created_date", _DT),
    ("customer_bank_name", _S),
    ("load_timestamp", _TS),
)

MERCHANT = _schema(
    ("merchant_id", _S),
    ("merchant_name", _S),
    ("merchant_country", _S),
    ("merchant_category_code", _L),
    ("processing_tier", _S),
    ("merchant_account_status", _S),
    ("merchant_risk_level", _S),
    ("merchant_bank_name", _S),
    ("registration_date", _DT),
    ("load_timestamp", _TS),
)

TRANSACTION = _schema(
    ("transaction_id", _S),
    ("merchant_id", _S),
    ("customer_id", _L),
    ("transaction_date", _TS),
    ("amount_usd", _D),
    ("currency", _S),
    ("payment_type", _S),
    ("transaction_status", _S),
    ("bank_name", _S),
    ("load_timestamp", _TS),
)

TRANSACTION_LOG = _schema(
    ("log_id", _S),
    ("transaction_id", _S),
    ("event_time", _TS),
    ("event_type", _S),
    ("error_code", _S),
    ("error_message", _S),
    ("system_component", _S),
    ("load_timestamp", _TS),
)

BRONZE = {
    "customer": CUSTOMER,
    "merchant": MERCHANT,
    "transaction": TRANSACTION,
    "transaction_log": TRANSACTION_LOG,
}

# Business key of each bronze entity.
KEYS = {
    "customer": "customer_id",
    "merchant": "merchant_id",
    "transaction": "transaction_id",
    "transaction_log": "transaction_id",
}

# Silver customer column order: account_status moves before the payment method.
SILVER_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_age",
    "customer_country",
    "account_status",
    "primary_payment_method",
    "risk_score",
    "uses_twofactor_auth",
    "account_created_date",
    "customer_bank_name",
    "load_timestamp",
]

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id",
    "merchant_id",
    "customer_id",
    "transaction_date",
    "amount_usd",
    "currency",
    "amount_aud",
    "fx_rate",
    "payment_type",
    "transaction_status",
    "is_fraud",
    "failure_category",
    "bank_name",
    "load_timestamp",
]

GOLD_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_age",
    "customer_country",
    "primary_payment_method",
    "account_status",
    "risk_score",
    "uses_twofactor_auth",
    "account_created_date",
]

GOLD_FACT_COLUMNS = [
    "transaction_id",
    "merchant_id",
    "customer_id",
    "transaction_date",
    "transaction_date_key",
    "payment_type",
    "transaction_status",
    "failure_category",
    "is_fraud",
    "amount_usd",
    "amount_aud",
    "fx_rate",
    "bank_name",
    "src_load_timestamp",
]
