"""Declared schemas of the raw input tables.

Inputs are always read with these types, never inferred: money is
decimal(18,2), times are zone-less timestamps, ids are bigint, and
chargeback reason codes stay text because they mix ``10.4`` and ``4837``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": T.DecimalType(18, 2),
}


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


FRAUD_TRANSACTIONS = struct(
    "transaction_id bigint, user_id bigint, device_id bigint, amount money, currency string, "
    "transaction_type string, payment_method string, status string, is_successful boolean, "
    "ip_address string, country_code string, city string, created_at timestamp_ntz, "
    "processed_at timestamp_ntz, _loaded_at timestamp_ntz")

FRAUD_USERS = struct(
    "user_id bigint, email string, phone_hash string, account_status string, is_verified boolean, "
    "verification_level string, signup_source string, signup_country string, "
    "signup_device_type string, created_at timestamp_ntz, last_login_at timestamp_ntz")

DEVICES = struct(
    "device_id bigint, user_id bigint, device_type string, os_name string, os_version string, "
    "browser_name string, browser_version string, device_fingerprint string, is_emulator boolean, "
    "is_rooted boolean, timezone string, language string, first_seen_at timestamp_ntz, "
    "last_seen_at timestamp_ntz")

FRAUD_LABELS = struct(
    "fraud_event_id bigint, transaction_id bigint, user_id bigint, fraud_type string, "
    "fraud_source string, confidence_score double, is_confirmed boolean, reviewed_by string, "
    "detected_at timestamp_ntz, confirmed_at timestamp_ntz, notes string")

PAYMENTS = struct(
    "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount money, "
    "currency string, plan string, payment_method string, country string, is_3ds boolean, "
    "is_recurring boolean, device_type string, is_chargeback boolean")

CHARGEBACKS = struct(
    "chargeback_id string, transaction_id string, customer_id string, transaction_date timestamp_ntz, "
    "chargeback_date timestamp_ntz, amount money, currency string, reason_code string, "
    "reason_category string, reason_description string, payment_method string, country string, "
    "plan string, is_3ds boolean, is_recurring boolean, dispute_filed boolean, dispute_won boolean, "
    "resolution_date timestamp_ntz, status string")

SIGNUPS = struct(
    "user_id string, signup_timestamp timestamp_ntz, email string, ip_address string, "
    "user_agent string, session_duration_seconds int, pages_viewed int, form_fill_time_seconds int, "
    "mouse_movements int, typing_speed_cpm int, screen_resolution string, timezone_offset int, "
    "is_vpn boolean, referral_source string, profile_completeness double, has_profile_photo boolean, "
    "bio_length int, email_has_numbers boolean, email_length int, ip_signup_count_24h int, "
    "device_signup_count_24h int, claimed_country string, ip_country string, "
    "country_mismatch boolean, is_fraud boolean")

FUNNEL_USERS = struct(
    "user_id bigint, signup_date date, signup_month string, source string, device string, "
    "country string, ab_variant string, engagement_score double")

EMAIL_EVENTS = struct(
    "user_id bigint, event_type string, event_time timestamp_ntz, email_type string")

CONVERSIONS = struct(
    "user_id bigint, event_type string, event_time timestamp_ntz, plan string, revenue money")

ACTIVITY_LOGS = struct(
    "id bigint, user_id bigint, event_name string, event_type string, entity_id bigint, "
    "entity_type string, properties string, session_id string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz")

SYNC_CONTROL = struct(
    "table_name string, sync_date date, last_max_id bigint, is_finished boolean, "
    "synced_at timestamp_ntz")

SQL_STATEMENTS = struct("statement_id bigint, sql_text string, executed_at timestamp_ntz")

ACCOUNTS = struct(
    "account_id bigint, name string, email string, phone string, address string, status string, "
    "anonymized_at timestamp_ntz, created_at timestamp_ntz")

PERSONAL_RECORDS = struct(
    "record_id bigint, system string, account_id bigint, name string, email string, phone string, "
    "address string, created_at timestamp_ntz")

USER_VERSIONS = struct(
    "version_id bigint, user_id bigint, name string, email string, role string, "
    "updated_at timestamp_ntz, changed_by string")

TABLES: dict[str, T.StructType] = {
    "user_versions": USER_VERSIONS,
    "accounts": ACCOUNTS,
    "personal_records": PERSONAL_RECORDS,
    "sql_statements": SQL_STATEMENTS,
    "fraud_transactions": FRAUD_TRANSACTIONS,
    "fraud_users": FRAUD_USERS,
    "devices": DEVICES,
    "fraud_labels": FRAUD_LABELS,
    "payments": PAYMENTS,
    "chargebacks": CHARGEBACKS,
    "signups": SIGNUPS,
    "funnel_users": FUNNEL_USERS,
    "email_events": EMAIL_EVENTS,
    "conversions": CONVERSIONS,
    "activity_logs": ACTIVITY_LOGS,
    "sync_control": SYNC_CONTROL,
}
