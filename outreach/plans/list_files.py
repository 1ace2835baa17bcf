"""The voice-bot, dialer, phone-matrix, retail and auto lists as sorted, numbered files for the platforms
that call and send."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.plans import campaigns as cp
from outreach.plans import retail_auto as ra
from outreach.session import checkpoint_root
from outreach.sources.delimited import read_with_lines, write_equal_parts
from outreach.spec import DEFAULT_AS_OF, DEFAULT_AUTO_SPEC, DEFAULT_DIALER_SPEC, DEFAULT_IVR_SPEC, CampaignSpec


@dataclass(frozen=True)
class ListFile:
    """A list and how its files are laid out: sort columns, the columns that name the debtor and the contact,
    columns that only serve to sort, and the separator."""

    rows: DataFrame
    order: tuple[str, ...]
    id: str
    contact: str
    descending: bool = False
    unwritten: tuple[str, ...] = ()
    sep: str = ","

    def sort_keys(self) -> list[Column]:
        """Values compare as text, NULL lowest; equal rows go by debtor and contact."""
        own = [F.col(f"`{c}`").cast("string") for c in self.order]
        last = [F.col(f"`{c}`").cast("string").asc() for c in (self.id, self.contact)]
        return [c.desc() if self.descending else c.asc() for c in own] + last


def other_lists(spark: SparkSession, base: str, telecom: CampaignSpec = DEFAULT_IVR_SPEC, dialer: CampaignSpec = DEFAULT_DIALER_SPEC,
                retail: ra.RetailSpec = ra.DEFAULT_RETAIL_SPEC, auto: ra.AutoSpec = ra.DEFAULT_AUTO_LIST_SPEC,
                auto_email: CampaignSpec = DEFAULT_AUTO_SPEC) -> dict[str, ListFile]:
    """Every list that is neither SMS, email nor IVR of the telecom portfolio, by name."""
    bots = ra.auto_bot(spark, base, auto)
    outstanding = F.col("list") == "saldo_insoluto"
    by_debtor = ("IDENTIFICACION", "CELULAR")
    return {
        "telecom_bot_single": ListFile(cp.telecom_bot_single(spark, base, telecom), ("IDENTIFICACION", "cuenta"), *by_debtor),
        "telecom_bot_triples": ListFile(
            cp.telecom_bot_triples(spark, base, telecom), ("identificacion", "phone_number", "phone_number_2", "phone_number_3"),
            "identificacion", "phone_number", descending=True),
        "telecom_dialer": ListFile(
            cp.telecom_dialer(spark, base, dialer, ("last_contact", "gross_units")),
            ("last_contact", "Marca", "Telefono 1", "CRM Origen", "gross_units"), "Documento", "Telefono 1", descending=True,
            unwritten=("last_contact", "gross_units")),
        "phone_matrix": ListFile(cp.phone_matrix(spark, base), ("contactability",), "identificacion", "phone1",
                                 unwritten=("contactability",)),
        "retail_bot": ListFile(ra.retail_bot(spark, base, retail), ("Telefono 3", "Telefono 2", "Telefono 1"), "Identificacion",
                               "Telefono 1", sep=";"),
        "retail_ivr": ListFile(ra.retail_ivr(spark, base, retail), ("PHONE NUMBER",), "VENDOR LEAD CODE", "PHONE NUMBER",
                               descending=True, sep=";"),
        "auto_sms": ListFile(ra.auto_sms(spark, base, auto), (), "identificacion", "Dato_Contacto"),
        "auto_ivr": ListFile(ra.auto_ivr(spark, base, auto), ("FECHA_CONTACTO", "FIRST NAME", "PHONE NUMBER", "TITLE", "MONTO_INICIAL"),
                             "VENDOR LEAD CODE", "PHONE NUMBER", descending=True),
        "auto_bot saldo": ListFile(bots.where(outstanding).drop("list", "FECHA CASTIGO"), by_debtor, *by_debtor),
        "auto_bot resto": ListFile(bots.where(~outstanding).drop("list"), by_debtor, *by_debtor),
        "auto_email": ListFile(ra.auto_email(spark, base, auto_email, ("origin", "stage")),
                               ("origin", "Dato_Contacto", "stage", "Canal"), "Cuenta", "Dato_Contacto", unwritten=("origin", "stage")),
    }


def write_list_files(lists: dict[str, ListFile], out_root: str, as_of: datetime = DEFAULT_AS_OF,
                     parts: int = 4) -> dict[str, DataFrame]:
    """Write each list as `<list> <yyyyMMdd> Part- <i>.csv` in `<out_root>/<list>-<yyyyMMdd>`; a rerun for the
    day replaces them. Returns the written rows per list, read back with their file and line."""
    written = {}
    for name, own in lists.items():
        spark, folder = own.rows.sparkSession, f"{out_root.rstrip('/')}/{name}-{as_of:%Y%m%d}"
        write_equal_parts(own.rows, folder, parts, own.sort_keys(), f"{name} {as_of:%Y%m%d}", own.unwritten, own.sep)
        written[name] = read_with_lines(spark, folder, [c for c in own.rows.columns if c not in own.unwritten], own.sep)
    return written


def other_list_files(spark: SparkSession, base: str, out_root: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                     parts: int = 4) -> DataFrame:
    """Write all lists and return one row per written line: list, file_name, line, id, contact.

    Without `out_root` the files go to a folder of their own in the checkpoint folder.
    """
    lists = other_lists(spark, base)
    written = write_list_files(lists, out_root or f"{checkpoint_root(spark)}/list-files-{uuid.uuid4().hex}", as_of, parts)
    out = None
    for name, rows in written.items():
        lines = rows.select(F.lit(name).alias("list"), "file_name", "line", F.col(f"`{lists[name].id}`").alias("id"),
                              F.col(f"`{lists[name].contact}`").alias("contact"))
        out = lines if out is None else out.unionByName(lines)
    return out
