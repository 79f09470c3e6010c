"""Small hand-made input tables, written as Parquet so the query functions can read them.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from claimscore.sources.schemas import TABLES

D = dt.date.fromisoformat


def settlement(
    claim_id,
    contract_id,
    loss_date,
    last="DOE",
    first="Ann",
    birth="1980-01-01",
    guarantee="ITTM",
    handling="INT",
    status="CLOS",
    risk="R1",
    start=None,
    end=None,
    gross="100.00",
    net="90.00",
    partition=202101,
):
    loss = D(loss_date) if loss_date else None
    start_d = D(start) if start else (loss or D("2020-01-01"))
    end_d = D(end) if end else start_d + dt.timedelta(days=10)
    return (
        claim_id,
        contract_id,
        guarantee,
        handling,
        status,
        risk,
        loss,
        last,
        first,
        D(birth) if birth else None,
        start_d,
        end_d,
        Decimal(gross),
        Decimal(net) if net is not None else None,
        partition,
    )


GUARANTEES = [
    ("ITTA", "INC", "Work accident cover"),
    ("ITTM", "INC", "Sick leave cover"),
    ("INV1", "INV", "Invalidity cover"),
    ("DC", "DC", None),
]


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as ``<folder>/<name>.parquet``."""
    for name, schema in TABLES.items():
        data = rows.get(name, GUARANTEES if name == "guarantees" else [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def book_file(claim_id, contract_id, loss_date, file_id=None, snapshot=202104):
    return (file_id or f"F{claim_id}", claim_id, contract_id, D(loss_date), 13, 14, snapshot)


def contract(contract_id, effective, amended, company="S001", snapshot=202104, mode="GI"):
    return (contract_id, mode, D(effective), D(amended) if amended else None, company, snapshot)


def payment(payment_id, file_id, contract_id, payment_loss_date, amount="50.00", paid="2020-02-01"):
    return (payment_id, file_id, contract_id, 13, 14, D(payment_loss_date), D(paid), Decimal(amount))
