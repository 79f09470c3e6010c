"""Declared schemas of the nine input tables.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly at the scan instead of drifting types through the job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

AMOUNT = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SETTLEMENTS = _schema(
    ("claim_id", StringType()),
    ("contract_id", StringType()),
    ("guarantee_code", StringType()),
    ("handling_type", StringType()),
    ("status", StringType()),
    ("risk_code", StringType()),
    ("loss_date", DateType()),
    ("last_name", StringType()),
    ("first_name", StringType()),
    ("birth_date", DateType()),
    ("period_start", DateType()),
    ("period_end", DateType()),
    ("gross_amount", AMOUNT),
    ("net_amount", AMOUNT),
    ("partition_month", IntegerType()),
)

GUARANTEES = _schema(
    ("guarantee_code", StringType()),
    ("risk_nature", StringType()),
    ("guarantee_label", StringType()),
)

CLAIM_FILES = _schema(
    ("file_id", StringType()),
    ("claim_id", StringType()),
    ("contract_id", StringType()),
    ("loss_date", DateType()),
    ("app_code", IntegerType()),
    ("carrier_code", IntegerType()),
    ("partition_month", IntegerType()),
)

PAYMENTS = _schema(
    ("payment_id", StringType()),
    ("file_id", StringType()),
    ("contract_id", StringType()),
    ("app_code", IntegerType()),
    ("carrier_code", IntegerType()),
    ("payment_loss_date", DateType()),
    ("payment_date", DateType()),
    ("payment_amount", AMOUNT),
)

CONTRACTS = _schema(
    ("contract_id", StringType()),
    ("management_mode", StringType()),
    ("effective_date", DateType()),
    ("amended_date", DateType()),
    ("company_id", StringType()),
    ("partition_month", IntegerType()),
)

COMPANIES = _schema(
    ("company_id", StringType()),
    ("company_name", StringType()),
    ("partition_month", IntegerType()),
)

MEMBERSHIPS = _schema(
    ("contract_id", StringType()),
    ("member_id", StringType()),
)

PORTFOLIO = _schema(
    ("contract_id", StringType()),
    ("establishment_id", StringType()),
    ("postal_code", StringType()),
)

REGISTRY = _schema(
    ("legal_unit_id", StringType()),
    ("activity_code", StringType()),
    ("created_date", DateType()),
)

DECLARATIONS = _schema(
    ("declaration_id", LongType()),
    ("claim_id", StringType()),
    ("contract_id", StringType()),
    ("member_id", StringType()),
    ("loss_date", DateType()),
    ("declared_date", DateType()),
)

TABLES: dict[str, StructType] = {
    "settlements": SETTLEMENTS,
    "guarantees": GUARANTEES,
    "claim_files": CLAIM_FILES,
    "payments": PAYMENTS,
    "contracts": CONTRACTS,
    "companies": COMPANIES,
    "memberships": MEMBERSHIPS,
    "portfolio": PORTFOLIO,
    "registry": REGISTRY,
    "declarations": DECLARATIONS,
}
