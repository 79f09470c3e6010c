"""Renaming tables that use the original source column names to this library's names.

Teams whose tables still carry the source system's French column names can
conform them on entry, once per table, so that every join key agrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.sources.schemas import TABLES

# Source column name -> library column name, per table (names as the source system spells them).
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "settlements": {
        "numutipre": "claim_id",
        "numconuti": "contract_id",
        "codgarele": "guarantee_code",
        "typdoss": "handling_type",
        "codstados": "status",
        "codris": "risk_code",
        "datsursin": "loss_date",
        "nom_assure": "last_name",
        "prenom_assure": "first_name",
        "date_naiss_assure": "birth_date",
        "debcoureg": "period_start",
        "fincoureg": "period_end",
        "mntbruind": "gross_amount",
        "mntnetind": "net_amount",
        "dt_partition": "partition_month",
    },
    "guarantees": {"codgarele": "guarantee_code", "lb_gstat": "risk_nature", "libgarele": "guarantee_label"},
    "claim_files": {
        "nudossier": "file_id",
        "nudossieruti": "claim_id",
        "nucontra": "contract_id",
        "dtsurv": "loss_date",
        "cdappli": "app_code",
        "cdcie": "carrier_code",
        "dt_partition": "partition_month",
    },
    "contracts": {
        "nucontra": "contract_id",
        "cdmodges": "management_mode",
        "dteffcon": "effective_date",
        "dtdermod": "amended_date",
        "cdsociete": "company_id",
        "dt_partition": "partition_month",
    },
    "payments": {
        "nudossier": "file_id",
        "nucontra": "contract_id",
        "cdappli": "app_code",
        "cdcie": "carrier_code",
        "dtsurv": "payment_loss_date",
        "mtprestation": "payment_amount",
    },
    "companies": {"cdsociete": "company_id", "dt_partition": "partition_month"},
    "memberships": {"nucontra": "contract_id", "idassureagi": "member_id"},
    "portfolio": {"num_contrat": "contract_id", "siret": "establishment_id", "cd_postal": "postal_code"},
    "registry": {"siren": "legal_unit_id", "apet700": "activity_code", "dcret": "created_date"},
}


# Columns that a source may lack; they are read as NULL.
OPTIONAL_COLUMNS = {"payments": {"payment_id", "payment_date", "payment_amount"}, "companies": {"company_name"}}


def check_columns(columns: list[str], table: str) -> None:
    """Raise if a declared column that is not optional is missing, naming it."""
    missing = [c for c in TABLES[table].fieldNames() if c not in columns and c not in OPTIONAL_COLUMNS.get(table, ())]
    if missing:
        raise ValueError(f"{table} lacks {', '.join(missing)}; it has {', '.join(columns)}")


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename source columns to library names and cast to the declared schema.

    Optional columns that the source lacks are added as NULLs of the declared
    type, so the result always has exactly the declared columns, in order; any
    other missing column is an error.
    """
    renamed = df.withColumnsRenamed({k: v for k, v in SOURCE_COLUMNS.get(table, {}).items() if k in df.columns})
    check_columns(renamed.columns, table)
    schema = TABLES[table]
    return renamed.select(
        *[
            (F.col(f.name) if f.name in renamed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
