"""The lending entities: declared schemas, keys and validation rules.

Each daily drop carries six entities. Four are keyed tables where the latest drop
wins (borrowers, identity checks, loan offers, user loans), one is an append-only
ledger where the first drop wins (transactions), and resolutions are stored as
received. ``valid_rules`` decide whether a row may enter its table; ``column_rules``
are the wider constraints of the stored schema, reported by the column check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from tableworks.operators.quality import Rule, domain, max_length, not_null

# Allowed values of the enumerated columns, compared case-sensitively.
KYC_STATUSES = ("Fail", "Success", "Pending")
OFFER_STATUSES = ("Active", "Expired")
LOAN_STATUSES = ("Applied", "Approved", "Rejected", "Active", "Closed", "Defaulted")
TRANSACTION_TYPES = ("Borrow", "Repay")
RESOLVED_FLAGS = ("Yes", "No")
# Loans that carry a balance.
BALANCE_STATUSES = ("Approved", "Active")

INITIAL_DATE = "2024-12-31"


@dataclass(frozen=True)
class Entity:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    valid_rules: tuple[Rule, ...]
    column_rules: tuple[Rule, ...] = field(default=())


BORROWERS = Entity(
    name="borrowers",
    schema=T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("user_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("phone", T.StringType()),
            T.StructField("date_of_birth", T.DateType()),
            T.StructField("address", T.StringType()),
            T.StructField("sign_up_date", T.TimestampNTZType()),
            T.StructField("account_closed_date", T.TimestampNTZType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=("user_id",),
    valid_rules=(not_null("user_id"),),
    column_rules=(
        not_null("user_id"),
        max_length("user_name", 100),
        max_length("email", 100),
        max_length("address", 255),
        max_length("phone", 15),
    ),
)

KYC_CHECKS = Entity(
    name="kyc_checks",
    schema=T.StructType(
        [
            T.StructField("kyc_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("document_type", T.StringType()),
            T.StructField("document_number", T.StringType()),
            T.StructField("kyc_status", T.StringType()),
            T.StructField("submitted_at", T.TimestampNTZType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=("user_id", "kyc_id"),
    valid_rules=(not_null("kyc_id"), not_null("user_id"), domain("kyc_status", KYC_STATUSES)),
    column_rules=(
        not_null("kyc_id"),
        domain("kyc_status", KYC_STATUSES),
        max_length("document_type", 50),
        max_length("document_number", 50),
    ),
)

_OFFER_FIELDS = ("loan_id", "loan_amount", "tenure", "interest_rate", "total_amount", "offer_status")
LOAN_OFFERS = Entity(
    name="loan_offers",
    schema=T.StructType(
        [
            T.StructField("loan_id", T.LongType()),
            T.StructField("loan_amount", T.IntegerType()),
            T.StructField("tenure", T.IntegerType()),
            T.StructField("interest_rate", T.DoubleType()),
            T.StructField("total_amount", T.DecimalType(15, 2)),
            T.StructField("offer_status", T.StringType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=("loan_id",),
    valid_rules=(*[not_null(c) for c in _OFFER_FIELDS], domain("offer_status", OFFER_STATUSES)),
    column_rules=(*[not_null(c) for c in _OFFER_FIELDS], domain("offer_status", OFFER_STATUSES)),
)

USER_LOANS = Entity(
    name="user_loans",
    schema=T.StructType(
        [
            T.StructField("loan_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("applied_date", T.TimestampNTZType()),
            T.StructField("approved_date", T.TimestampNTZType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=("loan_id", "user_id"),
    valid_rules=(
        not_null("loan_id"),
        not_null("user_id"),
        not_null("status"),
        domain("status", LOAN_STATUSES),
    ),
    column_rules=(
        not_null("loan_id"),
        not_null("user_id"),
        not_null("status"),
        domain("status", LOAN_STATUSES),
    ),
)

_TXN_FIELDS = ("transaction_id", "user_id", "loan_id", "amount", "transaction_type")
LOAN_TXNS = Entity(
    name="loan_txns",
    schema=T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("loan_id", T.LongType()),
            T.StructField("amount", T.DecimalType(10, 2)),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("transaction_date", T.TimestampNTZType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=("transaction_id",),
    valid_rules=(*[not_null(c) for c in _TXN_FIELDS], domain("transaction_type", TRANSACTION_TYPES)),
    column_rules=(*[not_null(c) for c in _TXN_FIELDS], domain("transaction_type", TRANSACTION_TYPES)),
)

RESOLUTIONS = Entity(
    name="resolutions",
    schema=T.StructType(
        [
            T.StructField("executive_id", T.LongType()),
            T.StructField("defaulter_id", T.LongType()),
            T.StructField("executive_name", T.StringType()),
            T.StructField("contact_number", T.StringType()),
            T.StructField("is_resolved", T.StringType()),
            T.StructField("assigned_at", T.TimestampNTZType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("business_date", T.DateType()),
        ]
    ),
    keys=(),
    valid_rules=(
        domain("is_resolved", RESOLVED_FLAGS),
        max_length("executive_name", 100),
        max_length("contact_number", 15),
    ),
    column_rules=(
        domain("is_resolved", RESOLVED_FLAGS),
        max_length("executive_name", 100),
        max_length("contact_number", 15),
    ),
)

ENTITIES = (BORROWERS, KYC_CHECKS, LOAN_OFFERS, USER_LOANS, LOAN_TXNS, RESOLUTIONS)
BY_NAME = {e.name: e for e in ENTITIES}

# Columns of the stored tables, as returned to users. Stored versions also keep the
# ``business_date`` of the drop each row came from, which later merges compare.
USERS_COLUMNS = (
    "user_id", "user_name", "email", "phone", "date_of_birth", "address",
    "account_status", "sign_up_date", "account_closed_date", "updated_at",
)
KYC_COLUMNS = (
    "kyc_id", "user_id", "document_type", "document_number", "kyc_status",
    "submitted_at", "updated_at",
)
OFFERS_COLUMNS = (
    "loan_id", "loan_amount", "tenure", "interest_rate", "total_amount",
    "offer_status", "updated_at",
)
USER_LOANS_COLUMNS = ("loan_id", "user_id", "status", "applied_date", "approved_date", "updated_at")
LEDGER_COLUMNS = (
    "transaction_id", "user_id", "loan_id", "amount", "transaction_type",
    "transaction_date", "business_date",
)
BALANCE_COLUMNS = (
    "loan_id", "user_id", "loan_amount", "due_date", "total_borrow", "total_repayment",
    "remaining_balance", "days_past_due", "updated_at",
)
DEFAULTER_COLUMNS = (
    "defaulter_id", "loan_id", "loan_amount", "remaining_balance", "days_past_due", "updated_at",
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
        T.StructField("row", T.StringType()),
    ]
)
