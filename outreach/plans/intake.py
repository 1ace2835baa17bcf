"""Assignment intake: repair the creditor's monthly file, lay it out for loading, classify
accounts into write-off and origin subsets, and build the phone directory.

The raw file has 56 positional fields. Rows whose tail collapsed into one cell on export are
repaired per row with array functions, so the repair is a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import labels as lb
from outreach.functions import money as mn
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators.dedup import keep_lowest
from outreach.operators.ordering import with_read_position
from outreach.session import checkpoint_root
from outreach.sources.delimited import replace_folder, write_delimited
from outreach.sources.tables import ASSIGNMENT_RAW, DIRECTORY, read_table

N_FIELDS = 56


def field(n: int) -> str:
    """Name of positional field n after repair: `1_` ... `56_`."""
    return f"{n}_"


def raw_field(n: int) -> str:
    return f"campo_{n:02d}"


def _null_or_empty(c: Column) -> Column:
    return F.coalesce(c == "", F.lit(True))


def _respread(values: dict[int, Column], original: dict[int, Column], first: int, last: int) -> dict[int, Column]:
    """If original field first+1 is NULL or empty and original field `first` holds `;`,
    spread its pieces over fields first, first+1, ...; empty pieces become NULL and fields
    past the last piece keep their values."""
    cell = original[first]
    pieces = F.split(cell, ";")
    collapsed = _null_or_empty(original[first + 1]) & F.coalesce(F.contains(cell, F.lit(";")), F.lit(False))
    out = dict(values)
    for n in range(first, last + 1):
        i = n - first
        out[n] = F.when(collapsed & (F.size(pieces) > i), F.nullif(F.get(pieces, i), F.lit(""))).otherwise(values[n])
    return out


def repair_assignment(raw: DataFrame) -> DataFrame:
    """Repaired assignment rows: `source_row` plus fields `1_`..`56_`.

    A blank field 18 means fields 17-40 were exported joined by `;` in field 17; a blank
    field 42 means the same for fields 41-51 in field 41. The two checks read the cells as
    delivered. Field 52 holds the active lines joined by `,`: lines one to four go to 52-55,
    and 56 keeps the fifth and later ones. Rows are numbered as they are read, unless `raw` numbers them.
    """
    positioned = raw if "source_row" in raw.columns else with_read_position(raw, "source_row")
    original = {n: F.col(raw_field(n)) for n in range(1, N_FIELDS + 1)}
    fixed = _respread(original, original, 17, N_FIELDS)
    fixed = _respread(fixed, original, 41, N_FIELDS)
    lines = F.split(fixed[52], ",")
    for i, n in enumerate(range(52, 56)):
        fixed[n] = F.nullif(F.get(lines, i), F.lit(""))
    rest = F.array_join(F.slice(lines, 5, F.greatest(F.size(lines), F.lit(1))), ",")
    fixed[56] = F.when(F.size(lines) >= 5, F.nullif(rest, F.lit("")))
    return positioned.select("source_row", *[fixed[n].alias(field(n)) for n in range(1, N_FIELDS + 1)])


def repair_raw_assignment(spark: SparkSession, base: str) -> DataFrame:
    """The raw assignment with collapsed rows re-split and the active lines spread out."""
    return repair_assignment(read_table(spark, base, ASSIGNMENT_RAW))


def known_origins(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col(field(3)).isin(*rules.ASSIGNMENT_ORIGINS))


def assignment_stage(df: DataFrame) -> Column:
    """Stage from the flag rules over fields 3, 5, 6, 7, 43, 12 and 13."""
    f = {n: F.col(field(n)) for n in (3, 5, 6, 7, 12, 13, 43)}
    return lb.intake_stage(f[3], f[5], f[6], f[7], f[43], f[12], f[13])


# Load-layout headers, in output order; `None` marks an empty filler column.
LOAD_LAYOUT: tuple[tuple[str | None, str], ...] = (
    ("1_", "Numero de Cliente"), ("2_", "[AccountAccountCode?]"), ("3_", "CRM Origen"),
    ("4_", "Edad de Deuda"), ("5_", "[PotencialMark?]"), ("6_", "[PrePotencialMark?]"),
    ("7_", "[WriteOffMark?]"), ("8_", "Monto inicial"), ("9_", "[ModInitCta?]"),
    ("10_", "[DeudaRealCuenta?]"), ("11_", "[BillCycleName?]"), ("12_", "Nombre Campana"),
    ("13_", "[DebtAgeInicial?]"), ("14_", "Nombre Casa de Cobro"), ("15_", "Fecha de Asignacion"),
    ("16_", "Deuda Gestionable"), ("17_", "Direccion Completa"), ("18_", "Fecha Final "),
    ("51_", "Email"), (None, "Telefono 1"), (None, "Telefono 2"), (None, "Telefono 3"),
    (None, "Telefono 4"), (None, "Valor Scoring"), ("19_", "Segmento"), ("20_", "[Documento?]"),
    ("21_", "[AccStsName?]"), ("22_", "Ciudad"), ("23_", "[InboxName?]"), ("24_", "Nombre del Cliente"),
    ("25_", "Id de Ejecucion"), ("26_", "Fecha de Vencimiento"), ("27_", "Numero Referencia de Pago"),
    ("28_", "MIN"), ("29_", "Plan"), ("30_", "Cuotas Aceleradas"), ("31_", "Fecha de Aceleracion"),
    ("32_", "Valor Acelerado"), ("33_", "Intereses Contingentes"),
    ("34_", "Intereses Corrientes Facturados"), ("35_", "Intereses por mora facturados"),
    ("36_", "Cuotas Facturadas"), ("37_", "Iva Intereses Contigentes Facturado"),
    ("38_", "Iva Intereses Corrientes Facturados"), ("39_", "Iva Intereses por Mora Facturado"),
    ("40_", "Precio Subscripcion"), ("41_", "Codigo de proceso"), ("42_", "[CustomerTypeId?]"),
    ("43_", "[RefinanciedMark?]"), ("44_", "[Discount?]"), ("2_", "[AccountAccountCode2?]"),
)
LOAD_ROUTES = ("Cargue", "Multimarca_Cargue", "Errores")


def assignment_load_from(repaired: DataFrame) -> DataFrame:
    """Known-origin rows in the 51-column load layout, routed to the outputs they belong to:
    `Cargue` (customer type 0-100), `Multimarca_Cargue` (those not written off) and `Errores`
    (every other row). A row routed to two outputs appears once per output."""
    rows = known_origins(repaired)
    ctype = F.trim(F.col(field(42)))
    ctype_num = F.when(ctype.rlike(r"^[0-9]{1,9}$"), ctype.cast("long"))
    valid = F.coalesce(ctype_num.between(*rules.VALID_CUSTOMER_TYPE_RANGE), F.lit(False))
    written_off = F.coalesce(F.col(field(7)) == "Y", F.lit(False))
    routes = F.when(valid & ~written_off, F.array(F.lit(LOAD_ROUTES[0]), F.lit(LOAD_ROUTES[1]))) \
        .when(valid, F.array(F.lit(LOAD_ROUTES[0]))) \
        .otherwise(F.array(F.lit(LOAD_ROUTES[2])))
    layout = [
        (F.col(src) if src is not None else F.lit("")).alias(header) for src, header in LOAD_LAYOUT
    ]
    return rows.select(F.explode(routes).alias("route"), "source_row", *layout)


def assignment_load(spark: SparkSession, base: str) -> DataFrame:
    """The assignment in load layout with its route (valid, valid not written off, rejects)."""
    return assignment_load_from(repair_raw_assignment(spark, base))


MULTI_ORIGIN = "Multiorigen"
ORIGIN_PAIRS: dict[str, str] = {"ASCARD": "ASCARD - RR", "RR": "ASCARD - RR", "BSCS": "BSCS - SGA", "SGA": "BSCS - SGA"}


def classify_assignment(repaired: DataFrame) -> DataFrame:
    """Known-origin rows with stage (53_), clean account (54_), decimal-comma amount (55_),
    segment (56_) and gross band (57_), one row per output subset they fall in."""
    rows = known_origins(repaired)
    gross = mn.parse_amount(field(9))
    stage = assignment_stage(rows)
    packed = F.concat_ws(",", *[F.col(field(n)) for n in range(52, 57)])
    derived = rows.select(
        "source_row", *[F.col(field(n)) for n in range(1, 52)],
        packed.alias("52_"),
        stage.alias("53_"),
        tx.intake_id(field(2)).alias("54_"),
        mn.decimal_comma(gross).alias("55_"),
        lb.customer_segment(field(42)).alias("56_"),
        mn.band(mn.whole_units(gross), rules.INTAKE_BANDS, rules.TELECOM_TOP_BAND).alias("57_"),
    ).where(F.col("53_").isNotNull())
    origin = F.col(field(3))
    pair = lb.lookup(origin, ORIGIN_PAIRS)
    castigo = F.array(
        F.lit(f"castigo|{MULTI_ORIGIN}"), F.concat(F.lit("castigo|"), origin), F.concat(F.lit("castigo|"), pair)
    )
    subsets = F.when(F.col("53_") == rules.INTAKE_WRITTEN_OFF, castigo).otherwise(F.array(F.lit(f"resto|{MULTI_ORIGIN}")))
    return derived.select(F.explode(subsets).alias("subset"), "source_row",
                          *[field(n) for n in range(1, 58)])


def assignment_classify(spark: SparkSession, base: str) -> DataFrame:
    """Assignment accounts classified and split into the eight write-off and origin subsets."""
    return classify_assignment(repair_raw_assignment(spark, base))


def write_classified(classified: DataFrame, path: str, sep: str = ";") -> None:
    """One folder per subset (`subset=castigo|BSCS` ...), parts sorted by origin."""
    writer = (classified.sortWithinPartitions("subset", field(3), "source_row")
              .write.partitionBy("subset").option("header", True).option("sep", sep))
    replace_folder(classified.sparkSession, path, writer.csv)


def current_accounts_from(repaired: DataFrame) -> DataFrame:
    """The latest assignment of each account (latest `15_` date, NULL oldest, then lowest
    source row), with how many rows the account had."""
    rows = known_origins(repaired).withColumn("account", tx.intake_id(field(2)))
    rows = rows.where(F.col("account").isNotNull() & (F.col("account") != ""))
    s = F.trim(F.col(field(15)))
    assigned = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    rows = rows.select(
        "account", "source_row",
        tx.intake_id(field(1)).alias("debtor"),
        F.col(field(3)).alias("origin"),
        assignment_stage(rows).alias("stage"),
        mn.parse_amount(field(9)).cast("decimal(18,2)").alias("gross"),
        assigned.alias("assigned"),
    )
    newest = F.min(F.struct(
        F.col("assigned").isNull().alias("n"),
        (F.lit(0) - F.datediff(F.col("assigned"), F.lit("1970-01-01").cast("date"))).alias("d"),
        F.col("source_row").alias("r"),
        F.struct("debtor", "origin", "stage", "gross", "assigned").alias("v"),
    ))
    return rows.groupBy("account").agg(newest.alias("__b"), F.count(F.lit(1)).alias("versions")).select(
        "account", "__b.v.debtor", "__b.v.origin", "__b.v.stage", "__b.v.gross", "__b.v.assigned", "versions"
    )


def assignment_current_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Current state of each assigned account: its latest assignment wins."""
    return current_accounts_from(repair_raw_assignment(spark, base))


# ---------------------------------------------------------------- directory

DIRECTORY_COLUMNS: tuple[str, ...] = ("identificacion", "cuenta", "ciudad", "depto", "dato", "tipodato")


def _directory_valid(num: Column) -> Column:
    return F.coalesce(num.between(*rules.DIRECTORY_MOBILE) | num.between(*rules.DIRECTORY_LANDLINE), F.lit(False))


def directory_extract_from(repaired: DataFrame) -> DataFrame:
    """Valid and repaired phones of the assignment, one row per (account, phone).

    Phones come from fields 47-50, the active lines 52-56 and the subscriber line 28 (unless
    it is a `VD` line). Old 7- and 8-digit landlines are upgraded with the area digit of the
    account's city; a row whose city is unknown repairs nothing.
    """
    area = ph.area_digit(F.col(field(22)))
    candidates = F.array(*[
        F.col(field(n)) if n != 28 else F.when(~F.coalesce(F.contains(F.col(field(28)), F.lit("VD")), F.lit(False)),
                                               F.col(field(28)))
        for n in rules.ASSIGNMENT_PHONE_FIELDS
    ])
    rows = repaired.select(
        tx.strip_chars(F.regexp_replace(F.upper(F.col(field(1))), r"[\sA-Z*]", ""), ".-").alias("identificacion"),
        tx.strip_chars(F.regexp_replace(F.upper(F.col(field(2))), r"[\sA-Z*]", ""), ".-").alias("cuenta"),
        area.alias("__area"),
        F.explode(F.filter(F.transform(candidates, ph.directory_phone_text), lambda x: x.isNotNull() & (x != "")))
        .alias("__digits"),
    )
    num = F.when(F.col("__digits").rlike(r"^[0-9]{1,18}$"), F.col("__digits").cast("long"))
    repaired_num = ph.repaired_landline(F.col("__digits"), F.col("__area"))
    dato = F.when(_directory_valid(num), F.col("__digits")).when(
        ~_directory_valid(num) & _directory_valid(repaired_num.cast("long")), repaired_num)
    phones = rows.select("identificacion", "cuenta", dato.alias("dato")).where(F.col("dato").isNotNull())
    best = phones.groupBy("cuenta", "dato").agg(F.min("identificacion").alias("identificacion"))
    return best.select(
        "identificacion", "cuenta", F.lit(rules.DEFAULT_AREA_CITY).alias("ciudad"),
        F.lit(rules.DEFAULT_AREA_CITY).alias("depto"), "dato", F.lit("telefono").alias("tipodato"),
    )


def directory_extract(spark: SparkSession, base: str) -> DataFrame:
    """Phone directory built from the assignment: valid and repaired numbers per account."""
    return directory_extract_from(repair_raw_assignment(spark, base))


def directory_merge_from(directory: DataFrame) -> DataFrame:
    """Valid phones of the demographic (`.csv`) directory files, one row per (phone, account);
    the lowest debtor, city, department and type win among copies."""
    rows = directory.where(F.col("file_name").endswith(".csv"))
    rows = rows.withColumn("dato", ph.valid_phone_text("dato", rules.CAMPAIGN_MOBILE, rules.CAMPAIGN_LANDLINE))
    rows = rows.where(F.col("dato").isNotNull()).select(*DIRECTORY_COLUMNS)
    return keep_lowest(rows, ["dato", "cuenta"], ["identificacion", "ciudad", "depto", "tipodato"]).select(
        *DIRECTORY_COLUMNS)


def directory_merge(spark: SparkSession, base: str) -> DataFrame:
    """The demographic directory files merged into one list of valid phones."""
    return directory_merge_from(read_table(spark, base, DIRECTORY))


def directory_mobiles_from(directory: DataFrame) -> DataFrame:
    """Distinct mobile lines per account over every directory file; the phone is in `tipodato`."""
    phone = ph.clean_phone("tipodato")
    num = F.when(phone.rlike(r"^[0-9]{1,18}$"), phone.cast("long"))
    rows = directory.select(phone.alias("Dato_Linea"), F.col("identificacion").alias("Documento"),
                            F.col("cuenta").alias("Cuenta"), num.alias("__n"))
    rows = rows.where(F.coalesce(F.col("__n").between(*rules.LABEL_MOBILE), F.lit(False)))
    best = rows.groupBy("Dato_Linea", "Cuenta").agg(F.min("Documento").alias("Documento"))
    return best.select("Dato_Linea", "Documento", "Cuenta",
                       F.concat(F.col("Cuenta"), F.lit("-")).alias("Cuenta_Next"))


def directory_mobiles(spark: SparkSession, base: str) -> DataFrame:
    """Mobile lines per account from the whole directory folder tree, with the dialer's
    next-account form (account followed by `-`)."""
    return directory_mobiles_from(read_table(spark, base, DIRECTORY))


# ---------------------------------------------------------------- the whole intake

LOAD_OUTPUTS: dict[str, str] = {"load|valid": "Cargue", "load|active": "Multimarca_Cargue", "load|rejects": "Errores"}
SUBSETS: tuple[str, ...] = (f"resto|{MULTI_ORIGIN}", f"castigo|{MULTI_ORIGIN}", *[
    f"castigo|{name}" for name in dict.fromkeys([*ORIGIN_PAIRS, *ORIGIN_PAIRS.values()])])


def intake_outputs(repaired: DataFrame) -> dict[str, DataFrame]:
    """Every output of an assignment by name: three load files, eight subsets and the directory.

    A row whose written-off flag is missing is in the valid load but not in the active one.
    """
    load, classified = assignment_load_from(repaired), classify_assignment(repaired)
    outputs = {name: load.where(F.col("route") == route).drop("route") for name, route in LOAD_OUTPUTS.items()}
    outputs["load|active"] = outputs["load|active"].where(F.col("`[WriteOffMark?]`").isNotNull())
    outputs |= {name: classified.where(F.col("subset") == name).drop("subset") for name in SUBSETS}
    return outputs | {"directory": directory_extract_from(repaired)}


def _output_account(name: str) -> Column:
    if name == "directory":
        return F.col("cuenta")
    return tx.intake_id("`[AccountAccountCode?]`") if name in LOAD_OUTPUTS else F.col("54_")


def intake_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct accounts of every output, also of empty ones, to reconcile the intake."""
    counts = None
    for name, rows in outputs.items():
        one = rows.select(F.nullif(_output_account(name), F.lit("")).alias("account")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("account").alias("accounts"))
        one = one.select(F.lit(name).alias("output"), "rows", "accounts")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def assignment_intake_run(spark: SparkSession, base: str, out_root: str | None = None, parts: int = 4) -> DataFrame:
    """A new assignment file from repair to reconciled outputs.

    The file is repaired once and kept in the checkpoint folder. With `out_root` every output is
    written to its own folder there, `;`-separated with a header, sorted by origin (the directory by
    phone); a rerun replaces them. Returns one row per output with its rows and distinct accounts.
    """
    checkpoint_root(spark)
    outputs = intake_outputs(repair_raw_assignment(spark, base).checkpoint())
    if out_root is not None:
        for name, rows in outputs.items():
            order = {"directory": ["dato", "cuenta"]}.get(
                name, ["CRM Origen" if name in LOAD_OUTPUTS else field(3), "source_row"])
            write_delimited(rows, f"{out_root.rstrip('/')}/{name.replace('|', '-')}", parts, order, sep=";", label=name.replace("|", " "))
    return intake_counts(outputs)
