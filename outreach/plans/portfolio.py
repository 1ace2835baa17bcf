"""Portfolio quality and insight jobs over the telecom, auto and retail portfolios.

Most reports first reduce the portfolio to one row per account (the lowest copy, by the
same tie-break the campaigns use), then aggregate. Every reduction is a grouped aggregate,
so a debtor or phone holding a large share of the rows is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach import rules
from outreach.functions import dates as dt
from outreach.functions import money as mn
from outreach.functions import phones as ph
from outreach.functions import text as tx
from outreach.operators import filters as fl
from outreach.operators.components import components_by_link
from outreach.operators.dedup import keep_lowest, top_n_per_key
from outreach.operators.ordering import with_read_position
from outreach.plans.campaigns import PORTFOLIO_COLUMNS, raw_tiebreak
from outreach.sources.tables import AUTO_PORTFOLIO, RETAIL_PORTFOLIO, TELECOM_PORTFOLIO, read_table
from outreach.sources.versions import publish, read_newest

PHONES = rules.TELECOM_PHONE_COLUMNS


def read_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TELECOM_PORTFOLIO).select(*PORTFOLIO_COLUMNS)


def one_row_per_account(portfolio: DataFrame, key: Column | None = None) -> DataFrame:
    """The lowest copy of each account (`acct` = cuenta without dashes) by debtor, then the
    other raw columns."""
    keyed = portfolio.withColumn("acct", key if key is not None else tx.campaign_account("cuenta"))
    return keep_lowest(keyed, ["acct"], raw_tiebreak())


def valid_phone_array(columns=PHONES, mobile=rules.CAMPAIGN_MOBILE, landline=rules.CAMPAIGN_LANDLINE) -> Column:
    """Sorted distinct valid phones of a row's contact columns (an empty array when none)."""
    cells = F.array(*[ph.valid_phone_text(c, mobile, landline) for c in columns])
    return F.array_sort(F.array_distinct(F.filter(cells, lambda x: x.isNotNull())))


def mobile_array(columns=PHONES) -> Column:
    return valid_phone_array(columns, rules.CAMPAIGN_MOBILE, None)


def landline_array(columns=PHONES) -> Column:
    return valid_phone_array(columns, None, rules.CAMPAIGN_LANDLINE)


def net_units(portfolio_row: DataFrame) -> Column:
    return mn.net_amount(mn.parse_amount("Mod_init_cta"), mn.discount_percent("descuento"))


# ---------------------------------------------------------------- typed load and validation


def typed_accounts(portfolio: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed account table, quarantined rows without an account)."""
    key = F.translate(F.trim("cuenta"), "-", "")
    keyed = portfolio.withColumn("__key", key)
    missing = keyed.where(F.coalesce(F.col("__key") == "", F.lit(True))).drop("__key")
    present = keyed.where(F.col("__key") != "")
    best = keep_lowest(present, ["__key"], raw_tiebreak())
    typed = best.select(
        F.col("__key").alias("cuenta"),
        tx.campaign_account("cuenta2").alias("cuenta_next"),
        F.trim("identificacion").alias("debtor"),
        tx.clean_name("nombrecompleto").alias("name"),
        F.lower(F.trim("marca")).alias("stage"),
        F.upper(F.trim("origen")).alias("origin"),
        F.coalesce(F.upper("marca_refinanciado") == "REFINANCIADO", F.lit(False)).alias("refinanced"),
        mn.parse_amount_non_negative("Mod_init_cta").try_cast("decimal(18,2)").alias("gross"),
        mn.discount_percent("descuento").try_cast("decimal(5,2)").alias("discount_pct"),
        dt.parse_date("fecha_vencimiento").alias("due_date"),
        dt.leading_iso_date("fechagestion_contactodirecto").alias("last_contact"),
        mobile_array().alias("mobiles"),
        landline_array().alias("landlines"),
        fl.usable_email("email1").alias("email"),
    )
    return typed, missing


def portfolio_typed_load(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio as a typed, cleaned table with one row per account."""
    return typed_accounts(read_portfolio(spark, base))[0]


def write_typed_load(spark: SparkSession, portfolio_csv: str, table_path: str, quarantine_path: str,
                     sep: str = ";") -> None:
    """Load a delimited portfolio file with a declared all-string schema, write the typed
    table partitioned by origin and the rows without an account to quarantine."""
    from outreach.sources.delimited import scan_delimited
    raw = scan_delimited(spark, portfolio_csv, PORTFOLIO_COLUMNS, sep=sep)
    typed, missing = typed_accounts(raw)
    typed.write.mode("overwrite").partitionBy("origin").parquet(table_path)
    missing.write.mode("overwrite").parquet(quarantine_path)


def validate_portfolio(portfolio: DataFrame) -> DataFrame:
    """Every portfolio row with its read position and the sorted codes of failed checks."""
    rows = with_read_position(portfolio, "source_row")
    acct = F.trim(F.translate(F.col("cuenta"), "-", ""))
    amount = F.trim("Mod_init_cta")
    has_phone = F.size(valid_phone_array()) > 0
    has_email = fl.usable_email("email1").isNotNull()
    same_row = Window.partitionBy(*PORTFOLIO_COLUMNS).orderBy("source_row")
    checks = [
        ("bad_amount", ~F.coalesce(amount.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit(False))),
        ("bad_discount", ~mn.is_no_discount("descuento")
         & mn.discount_percent("descuento").isNull()),
        ("bad_due_date", dt.parse_date("fecha_vencimiento").isNull()),
        ("duplicate", F.row_number().over(same_row) > 1),
        ("no_account", ~F.coalesce(acct.rlike(r"^[0-9]+$"), F.lit(False))),
        ("no_contact", ~has_phone & ~has_email),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda x: x.isNotNull())
    return rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def portfolio_validate(spark: SparkSession, base: str) -> DataFrame:
    """Row-by-row validation verdict of the telecom portfolio."""
    return validate_portfolio(read_portfolio(spark, base)).select("source_row", "cuenta", "reasons", "valid")


def write_portfolio_validation(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    validated.where("valid").drop("reasons", "valid").write.mode("overwrite").parquet(clean_path)
    validated.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)


def portfolio_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Accounts delivered more than once, and the columns whose values differ between copies."""
    rows = read_portfolio(spark, base).withColumn("acct", tx.campaign_account("cuenta"))
    cols = sorted(PORTFOLIO_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*PORTFOLIO_COLUMNS)).alias("distinct_rows")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"__mn{i}"), F.max(c).alias(f"__mx{i}"), F.count(c).alias(f"__nn{i}")]
    per = rows.groupBy("acct").agg(*aggs).where(F.col("rows") >= 2)
    differs = [
        F.when((F.col(f"__mn{i}") != F.col(f"__mx{i}"))
               | ((F.col(f"__nn{i}") > 0) & (F.col(f"__nn{i}") < F.col("rows"))), F.lit(c))
        for i, c in enumerate(cols)
    ]
    return per.select(F.col("acct").alias("cuenta"), "rows", "distinct_rows",
                      F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("conflicting"))


# ---------------------------------------------------------------- distributions


def portfolio_contactability(spark: SparkSession, base: str) -> DataFrame:
    """Accounts reachable by mobile, landline or email, by origin and stage."""
    acc = one_row_per_account(read_portfolio(spark, base))
    flags = acc.select(
        "origen", F.lower(F.trim("marca")).alias("stage"),
        (F.size(mobile_array()) > 0).alias("m"),
        (F.size(landline_array()) > 0).alias("l"),
        fl.usable_email("email1").isNotNull().alias("e"),
    )
    return flags.groupBy("origen", "stage").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("m").alias("with_mobile"),
        F.count_if("l").alias("with_landline"),
        F.count_if("e").alias("with_email"),
        F.count_if(~F.col("m") & ~F.col("l") & ~F.col("e")).alias("with_none"),
    )


def debt_band_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and gross debt over the ten amount bands, by origin."""
    acc = one_row_per_account(read_portfolio(spark, base))
    gross = mn.whole_units(mn.parse_amount("Mod_init_cta"))
    rows = acc.select("origen", gross.alias("gross")).withColumn("band", mn.band(F.col("gross")))
    return rows.groupBy("origen", "band").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("long").alias("gross_total"),
    )


def top_debtors_by_debt(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k debtors owing the most net amount in each origin (ties: lowest id)."""
    acc = one_row_per_account(read_portfolio(spark, base))
    per_debtor = acc.select("origen", "identificacion", "acct", F.coalesce(net_units(acc), F.lit(0)).alias("net")) \
        .groupBy("origen", "identificacion").agg(
            F.sum("net").cast("long").alias("net_total"), F.count_distinct("acct").alias("accounts"))
    ranked = top_n_per_key(per_debtor, ["origen"], [F.col("net_total").desc(), F.col("identificacion").asc_nulls_last()],
                           k, "rank")
    return ranked.select("origen", F.col("rank").cast("int").alias("rank"), "identificacion", "net_total", "accounts")


def approx_debt_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net debt per account, by origin.

    Quantile sketches merge on the map side; `accuracy` 10000 bounds the rank error at 0.01%
    of the group, well inside the 1% allowed.
    """
    acc = one_row_per_account(read_portfolio(spark, base))
    nets = acc.select("origen", net_units(acc).alias("net")).where(F.col("net").isNotNull())
    q = F.percentile_approx("net", [0.5, 0.9, 0.99], accuracy)
    return nets.groupBy("origen").agg(F.count(F.lit(1)).alias("accounts"), q.alias("__q")).select(
        "origen", "accounts", F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"), F.col("__q")[2].cast("long").alias("p99"))


def approx_distinct_contacts(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid mobiles (HyperLogLog) and exact row counts per origin and stage."""
    rows = read_portfolio(spark, base).select(
        "origen", F.lower(F.trim("marca")).alias("stage"), mobile_array().alias("__m"))
    exploded = rows.select("origen", "stage", F.posexplode_outer("__m").alias("__pos", "phone"))
    out = exploded.groupBy("origen", "stage").agg(
        F.approx_count_distinct("phone", rsd).cast("double").alias("mobiles"),
        F.count_if(F.coalesce(F.col("__pos") == 0, F.lit(True))).alias("rows"),
        F.count("phone").alias("__values"),
    )
    return out.where(F.col("__values") > 0).drop("__values")


# ---------------------------------------------------------------- shared phones and debtors


def debtor_mobiles(portfolio: DataFrame) -> DataFrame:
    """Distinct (identificacion, phone, acct) for every valid mobile of every row."""
    return portfolio.select(
        "identificacion", tx.campaign_account("cuenta").alias("acct"), F.explode(mobile_array()).alias("phone")
    ).distinct()


def shared_phone_debtors(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Mobiles listed for at least `k` different debtors."""
    pairs = debtor_mobiles(read_portfolio(spark, base))
    per = pairs.groupBy("phone").agg(F.count_distinct("identificacion").alias("debtors"),
                                     F.count_distinct("acct").alias("accounts"))
    return per.where(F.col("debtors") >= k)


def shared_phone_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Debtors linked through shared valid mobiles, grouped into connected components."""
    pairs = debtor_mobiles(read_portfolio(spark, base))
    labels = components_by_link(pairs, "identificacion", "phone").checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("identificacion", F.col("label").alias("cluster_id"), "cluster_size")


def cross_portfolio_debtors(spark: SparkSession, base: str) -> DataFrame:
    """Debtors owing in more than one portfolio (telecom, auto, retail)."""
    def clean(c: str) -> Column:
        return F.regexp_replace(F.col(c), r"[\s.\-]", "")

    tel = read_table(spark, base, TELECOM_PORTFOLIO).select(
        clean("identificacion").alias("debtor_id"), F.lit(1).alias("p"), tx.campaign_account("cuenta").alias("acct"))
    auto = read_table(spark, base, AUTO_PORTFOLIO).select(
        clean("identificacion").alias("debtor_id"), F.lit(2).alias("p"), tx.campaign_account("cuenta").alias("acct"))
    ret = read_table(spark, base, RETAIL_PORTFOLIO).select(
        clean("Identificacion").alias("debtor_id"), F.lit(3).alias("p"), F.col("Llave").alias("acct"))
    rows = tel.unionByName(auto).unionByName(ret).where(F.coalesce(F.col("debtor_id") != "", F.lit(False)))
    per = rows.distinct().groupBy("debtor_id").agg(
        F.max(F.when(F.col("p") == 1, True)).alias("t"), F.max(F.when(F.col("p") == 2, True)).alias("a"),
        F.max(F.when(F.col("p") == 3, True)).alias("r"),
        F.count(F.when(F.col("acct").isNotNull(), F.struct("p", "acct"))).alias("accounts"))
    n = sum(F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in ("t", "a", "r"))
    names = F.concat_ws(",", F.when(F.col("t"), "telecom"), F.when(F.col("a"), "auto"), F.when(F.col("r"), "retail"))
    return per.where(n >= 2).select("debtor_id", names.alias("portfolios"), "accounts")


def debtor_master(spark: SparkSession, base: str) -> DataFrame:
    """One clean record per debtor: most frequent standard name, greeting name, how many
    different names, accounts and valid mobiles the debtor has."""
    rows = read_portfolio(spark, base).withColumn("debtor", F.trim("identificacion")) \
        .where(F.coalesce(F.col("debtor") != "", F.lit(False)))
    names = rows.select("debtor", tx.clean_name("nombrecompleto").alias("name")).where(F.col("name") != "")
    by_name = names.groupBy("debtor", "name").agg(F.count(F.lit(1)).alias("n"))
    best = by_name.groupBy("debtor").agg(
        F.min(F.struct((F.lit(0) - F.col("n")).alias("k"), F.col("name"))).getField("name").alias("name"),
        F.count(F.lit(1)).alias("names"))
    accounts = rows.groupBy("debtor").agg(F.count_distinct(tx.campaign_account("cuenta")).alias("accounts"))
    mobiles = rows.select("debtor", F.explode(mobile_array()).alias("phone")).distinct() \
        .groupBy("debtor").agg(F.count(F.lit(1)).alias("mobiles"))
    out = accounts.join(best, "debtor", "left").join(mobiles, "debtor", "left")
    return out.select(
        F.col("debtor").alias("identificacion"), "name", tx.short_name(F.col("name")).alias("short_name"),
        F.coalesce("names", F.lit(0)).cast("long").alias("names"), "accounts",
        F.coalesce("mobiles", F.lit(0)).cast("long").alias("mobiles"))


# ---------------------------------------------------------------- account history

TRACKED: tuple[str, ...] = ("marca", "origen", "Mod_init_cta", "descuento", "tipo_pago")


def daily_states(portfolio: DataFrame) -> DataFrame:
    """The lowest row of each account and assignment date, with all its columns."""
    rows = portfolio.select(*PORTFOLIO_COLUMNS).withColumn("acct", tx.campaign_account("cuenta")) \
        .withColumn("day", dt.parse_date("fecha_asignacion")).where(F.col("day").isNotNull())
    return keep_lowest(rows, ["acct", "day"], raw_tiebreak())


def account_versions(states: DataFrame) -> DataFrame:
    """Versions of each account's tracked attributes over assignment dates (type-2 history)."""
    w = Window.partitionBy("acct").orderBy("day")
    tracked = F.struct(*[F.col(c) for c in TRACKED])
    starts = states.withColumn("__prev", F.lag(tracked).over(w)).where(
        F.col("__prev").isNull() | ~tracked.eqNullSafe(F.col("__prev")))
    versions = starts.withColumn("valid_to", F.lead("day").over(w))
    return versions.select(
        F.col("acct").alias("cuenta"), F.col("day").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def account_history_scd(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of account attributes with validity intervals and a current flag."""
    return account_versions(daily_states(read_portfolio(spark, base)))


def upsert_history(spark: SparkSession, states_root: str, history_root: str, snapshot: DataFrame) -> None:
    """Merge a portfolio snapshot into the stored daily states and publish the history they give.

    The states keep every assignment date, so snapshots may come late, twice or in any order:
    the history always equals one built from all snapshots at once.
    """
    stored = read_newest(spark, states_root)
    rows = snapshot.select(*PORTFOLIO_COLUMNS)
    publish(daily_states(rows if stored is None else stored.select(*PORTFOLIO_COLUMNS).unionByName(rows)), states_root)
    publish(account_versions(read_newest(spark, states_root)), history_root)
