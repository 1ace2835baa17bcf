"""From a delimited portfolio file to the campaign files that the sending platforms take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.plans import campaigns as cp
from outreach.session import checkpoint_root
from outreach.sources.delimited import read_with_lines, scan_delimited, write_equal_parts
from outreach.spec import DEFAULT_IVR_SPEC, CampaignSpec

# Per list, the columns that name the account and the contact.
IDENTITY: dict[str, tuple[str, str]] = {
    "SMS": ("Cuenta_Next", "Dato_Contacto"),
    "EMAIL": ("Cuenta", "Dato_Contacto"),
    "IVR": ("SOURCE ID", "PHONE NUMBER"),
}


def write_campaign_files(spark: SparkSession, portfolio_files: str, out_root: str,
                         spec: CampaignSpec = DEFAULT_IVR_SPEC, parts: int = 4) -> dict[str, DataFrame]:
    """Read the `;` portfolio files and write the SMS, email and IVR lists as sorted, numbered parts.

    Files are named `<list> <yyyyMMdd> Part- <i>.csv` and lie in `<out_root>/<list>-<yyyyMMdd>`; a
    rerun for the day replaces them. The portfolio is read and cleaned once. Returns the written
    rows per list, read back with their file and line.
    """
    checkpoint_root(spark)
    raw = scan_delimited(spark, portfolio_files).select(*cp.PORTFOLIO_COLUMNS)
    prepared = cp.prepare_telecom(raw).checkpoint()
    lists = {
        "SMS": (cp.sms_layout(cp.sms_rows_from(prepared, spec), spec),
                [F.col(c).asc() for c in ("Cuenta_Next", "Dato_Contacto")], ()),
        "EMAIL": (cp.email_list_from(prepared, spec, ("origin",)),
                  [F.col(c).asc() for c in ("origin", "Dato_Contacto", "Edad_Mora", "Canal", "Cuenta")], ("origin",)),
        "IVR": (cp.ivr_list_from(prepared, spec),
                [F.col(c).desc() for c in ("FECHA_CONTACTO", "FIRST NAME", "PHONE NUMBER")], ()),
    }
    written = {}
    for name, (rows, order, unwritten) in lists.items():
        folder = f"{out_root.rstrip('/')}/{name}-{spec.as_of:%Y%m%d}"
        write_equal_parts(rows, folder, parts, order, f"{name} {spec.as_of:%Y%m%d}", unwritten)
        written[name] = read_with_lines(spark, folder, [c for c in rows.columns if c not in unwritten])
    return written


def campaign_files(spark: SparkSession, portfolio_files: str, out_root: str,
                   spec: CampaignSpec = DEFAULT_IVR_SPEC, parts: int = 4) -> DataFrame:
    """Write the campaign files and return one row per written line: list, file, line, account, contact."""
    out = None
    for name, rows in write_campaign_files(spark, portfolio_files, out_root, spec, parts).items():
        account, contact = IDENTITY[name]
        lines = rows.select(F.lit(name).alias("list"), "file_name", "line",
                            F.col(account).alias("account"), F.col(contact).alias("contact"))
        out = lines if out is None else out.unionByName(lines)
    return out
