"""Reference SQL for DuckDB, written from the business rules independently of the Spark
plans, over the same tables registered as views under their names. Tests run both and
compare the results; the Spark jobs stay the implementation.

Each constant is named for the query it computes. Small SQL expression builders keep the
repeated rules (phone validity, name cleaning, amounts) written once.
"""

from __future__ import annotations

from outreach import rules
from outreach.functions.text import HONORIFICS, MISDECODED_LETTERS
from outreach.plans.campaigns import PORTFOLIO_COLUMNS
from outreach.spec import DEFAULT_AS_OF


def _q(c: str) -> str:
    return '"' + c + '"'


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


def clean_phone(c: str) -> str:
    return f"regexp_replace(trim({c}), '\\.0$', '')"


def valid_phone(c: str, mobile=rules.CAMPAIGN_MOBILE, landline=rules.CAMPAIGN_LANDLINE) -> str:
    """The cleaned phone when all digits and in one of the ranges, else NULL."""
    p = clean_phone(c)
    conds = []
    if mobile:
        conds.append(f"TRY_CAST({p} AS BIGINT) BETWEEN {mobile[0]} AND {mobile[1]}")
    if landline:
        conds.append(f"TRY_CAST({p} AS BIGINT) BETWEEN {landline[0]} AND {landline[1]}")
    return f"CASE WHEN regexp_matches({p}, '^[0-9]{{1,18}}$') AND ({' OR '.join(conds)}) THEN {p} END"


def clean_name(c: str) -> str:
    s = c
    for bad, good in MISDECODED_LETTERS:
        bad_sql = " || ".join(f"chr({ord(ch)})" for ch in bad)
        s = f"replace({s}, {bad_sql}, {_lit(good)})"
    s = f"' ' || translate(upper({s}), 'Ñ', 'N') || ' '"
    alternation = "|".join(h.replace("(", "\\(").replace(")", "\\)") for h in HONORIFICS)
    hon = f"'([^\\p{{L}}\\p{{N}}])({alternation})\\.?([^\\p{{L}}\\p{{N}}])'"
    s = f"regexp_replace(regexp_replace({s}, {hon}, '\\1\\3', 'g'), {hon}, '\\1\\3', 'g')"
    s = f"regexp_replace({s}, '[0-9.#$/<>*¡!?¿_\\-{{}}+]', '', 'g')"
    return f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"


def short_name(name: str) -> str:
    t = [f"string_split({name}, ' ')[{i + 1}]" for i in range(4)]
    return (f"CASE WHEN length({t[1]}) > 3 THEN {t[1]} WHEN length({t[2]}) > 3 THEN {t[2]} "
            f"WHEN length({t[0]}) > 3 THEN {t[0]} WHEN length({t[3]}) > 3 THEN {t[3]} ELSE {t[1]} END")


def amount(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^-?[0-9]{{1,17}}(\\.[0-9]{{1,6}})?$') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(24,6)) END")


def no_discount(c: str) -> str:
    return f"coalesce(upper(trim({c})) IN {_in(rules.NO_DISCOUNT_TOKENS)}, true)"


def discount_pct(c: str) -> str:
    num = f"TRY_CAST(replace(trim({c}), '%', '') AS DECIMAL(9,4))"
    return (f"CASE WHEN {no_discount(c)} THEN 0::DECIMAL(9,4) "
            f"WHEN regexp_matches(trim({c}), '^[0-9]{{1,3}}(\\.[0-9]{{1,4}})?%?$') AND {num} <= 100 THEN {num} END")


def net(gross: str, pct: str) -> str:
    return f"trunc({gross} * (1::DECIMAL(1,0) - {pct} * 0.01::DECIMAL(3,2)))::BIGINT"


def band(a: str, bands=rules.TELECOM_BANDS, top=rules.TELECOM_TOP_BAND) -> str:
    whens = " ".join(f"WHEN {a} <= {u} THEN {_lit(label)}" for u, label in bands)
    return f"CASE {whens} WHEN {a} IS NOT NULL THEN {_lit(top)} END"


def parse_date(c: str) -> str:
    s = f"trim({c})"
    return (f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({s}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_matches({s}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({s}, '%d/%m/%Y')::DATE END")


def usable_email(c: str) -> str:
    e = f"lower(trim({c}))"
    bad = " OR ".join(f"contains({e}, {_lit(t)})" for t in rules.EMAIL_PLACEHOLDERS)
    return f"CASE WHEN {e} <> '' AND contains({e}, '@') AND NOT ({bad}) THEN {e} END"


PORTFOLIO_ORDER = ", ".join(f"{_q(c)} NULLS LAST" for c in ["identificacion"] + [
    c for c in PORTFOLIO_COLUMNS if c != "identificacion"])
ALL_STAGES_SQL = _in(rules.STAGE_GROUPS["Todo"] + tuple(rules.STAGE_ADDITIONS.values()))
ORIGINS_SQL = _in(rules.ORIGINS)
PHONE_LIST = "[" + ", ".join(_q(c) for c in rules.TELECOM_PHONE_COLUMNS) + "]"
AS_OF_DATE = f"DATE '{DEFAULT_AS_OF.date().isoformat()}'"

_PREPARED = f"""
  SELECT *,
    replace(cuenta, '-', '') AS acct,
    replace(cuenta2, '-', '') AS acct_next,
    upper(trim(origen)) AS origin,
    CASE WHEN coalesce(upper(trim(marca_refinanciado)) = 'REFINANCIADO', false)
         THEN {_lit(rules.REFINANCED_STAGE)} ELSE lower(trim(marca)) END AS stage,
    {no_discount('descuento')} AS no_disc,
    CASE WHEN {no_discount('descuento')} THEN '0' ELSE trim(descuento) END AS discount,
    trunc({amount('Mod_init_cta')})::BIGINT AS gross_units,
    {net(amount('Mod_init_cta'), discount_pct('descuento'))} AS net_units,
    {parse_date('fecha_vencimiento')} AS due_date,
    CASE WHEN upper(trim(origen)) = 'RR' THEN replace(cuenta, '-', '') ELSE referencia END AS reference,
    {clean_name('nombrecompleto')} AS name,
    coalesce(lower(trim(tipo_pago)) IN ('', 'pago parcial', 'sin pago'), true) AS unpaid,
    CASE WHEN coalesce(trim(tipo_pago) = '', true) THEN 'Sin Pago' ELSE tipo_pago END AS pay_type
  FROM portfolio
"""

_AUDIENCE = f"""
  SELECT *, CASE WHEN coalesce(trim(ciudad) = {_lit(rules.APPLE_MANUAL_CITY)}, false)
                 THEN {_lit(rules.APPLE_MANUAL_LABEL)} ELSE stage END AS marca2
  FROM prepared
  WHERE stage IN {ALL_STAGES_SQL} AND origin IN {ORIGINS_SQL} AND unpaid
    AND coalesce(trim(reference) <> '', false)
    AND gross_units IS NOT NULL
"""

TELECOM_SMS_SQL = f"""
WITH prepared AS ({_PREPARED}),
aud AS ({_AUDIENCE}),
phones AS (
  SELECT *, {valid_phone('cell', rules.CAMPAIGN_MOBILE, None)} AS phone
  FROM (SELECT *, UNNEST({PHONE_LIST}) AS cell FROM aud)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acct, phone ORDER BY {PORTFOLIO_ORDER}) AS rn
  FROM phones WHERE phone IS NOT NULL
)
SELECT identificacion AS "Identificacion", acct AS "Cuenta_Next", acct_next AS "Cuenta",
  fecha_asignacion AS "Fecha_Asignacion", stage AS "Edad_Mora", origin AS "CRM", net_units AS "Saldo_Asignado",
  customer_type_id AS "Segmento", '$ ' || format('{{:,}}', net_units) AS "Form_Moneda", name AS "Nombre_Completo",
  {band('net_units')} AS "Rango", reference AS "Referencia", phone AS "Dato_Contacto",
  '{DEFAULT_AS_OF.strftime('%H')}' AS "Hora_Envio", '{DEFAULT_AS_OF.strftime('%H:%M')}' AS "Hora_Real",
  '{DEFAULT_AS_OF.strftime('%d/%m/%Y')}' AS "Fecha_Envio", marca2, discount AS "DCTO", gross_units AS "DEUDA_REAL",
  CAST(due_date AS VARCHAR) AS "FLP",
  CASE origin WHEN 'BSCS' THEN 'Postpago' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios'
              WHEN 'ASCARD' THEN 'Equipo' ELSE origin END AS "PRODUCTO",
  fechapromesa, pay_type AS "TIPO_PAGO", mejorperfil_mes AS "MEJOR PERFIL",
  CAST(date_diff('day', due_date, {AS_OF_DATE}) AS INTEGER) AS "DIAS DE MORA", {short_name('name')} AS "NOMBRE CORTO"
FROM ranked WHERE rn = 1
"""

TELECOM_EMAIL_SQL = f"""
WITH prepared AS ({_PREPARED}),
aud AS ({_AUDIENCE}),
mails AS (SELECT *, {usable_email('email1')} AS email FROM aud),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acct_next, email ORDER BY {PORTFOLIO_ORDER}) AS rn
  FROM mails WHERE email IS NOT NULL
)
SELECT CASE WHEN length(email) - length(replace(email, '@', '')) = 1 THEN 'EMAIL' ELSE 'DELIMITAR' END AS "Canal",
  email AS "Dato_Contacto", discount AS descuento, stage AS "Edad_Mora",
  CASE origin WHEN 'BSCS' THEN 'Postpago' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios'
              WHEN 'ASCARD' THEN 'Equipo' ELSE origin END AS "CRM",
  '$ ' || format('{{:,}}', net_units) AS "Form_Moneda", name AS "Nombre_Completo", reference AS "Referencia",
  acct_next AS "Cuenta", marca2, 'CONTEO' AS "B", 'FORMULA' AS "C"
FROM ranked WHERE rn = 1
"""


def _stage_or_zero(c: str) -> str:
    return f"CASE WHEN coalesce(trim({c}) = '', true) THEN '0' ELSE {c} END"


TOUCHES_SMS_SQL = f"""
SELECT coalesce(nullif(trim("Cuenta"), ''), '0') AS "Cuenta_Real", min("Cuenta_Next") AS "Cuenta_Sin_Punto",
  min({_stage_or_zero('"Edad_Mora"')}) AS "Marca", 'Mensajeria' AS "Recurso", count(*) AS "Cantidad"
FROM send_log WHERE starts_with(file_name, 'SMS/') AND ends_with(file_name, '.csv') GROUP BY 1
"""

TOUCHES_EMAIL_SQL = f"""
SELECT trim("Cuenta") AS "Cuenta_Real", trim("Cuenta") AS "Cuenta_Sin_Punto",
  min({_stage_or_zero('"Edad_Mora"')}) AS "Marca", 'EMAIL' AS "Recurso", count(*) AS "Cantidad"
FROM send_log WHERE starts_with(file_name, 'EMAIL/') AND trim("Cuenta") NOT IN ('', '0') GROUP BY 1
"""

TOUCHES_BOT_SQL = f"""
SELECT trim("Cuenta_Next") AS "Cuenta_Real", min("Cuenta") AS "Cuenta_Sin_Punto",
  min({_stage_or_zero('coalesce("Edad_de_Mora", "NOMBRE_CAMPANA", "Edad_Mora")')}) AS "Marca",
  'BOT' AS "Recurso", count(*) AS "Cantidad"
FROM send_log WHERE starts_with(file_name, 'BOT/') GROUP BY 1
"""

TOUCHES_IVR_SQL = f"""
SELECT replace(source_id, '-', '') AS "Cuenta_Real", replace(source_id, '-', '') AS "Cuenta_Sin_Punto",
  min({_stage_or_zero('first_name')}) AS "Marca", 'IVR' AS "Recurso", count(*) AS "Cantidad"
FROM call_log WHERE status IN {_in(rules.TOUCH_CODES)} GROUP BY 1
"""

TOUCHES_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (TOUCHES_SMS_SQL, TOUCHES_EMAIL_SQL, TOUCHES_BOT_SQL, TOUCHES_IVR_SQL))

COUNT_FILE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, file_name, count(*) AS rows, count(*) + 1 AS lines FROM {t} GROUP BY file_name"
    for t in ("call_log", "send_log", "directory"))

_CALL_COLS = ("last_local_call_time", "status", "vendor_lead_code", "source_id", "list_id", "phone_number",
              "title", "first_name", "last_name")

CALL_LOG_DEDUP_SQL = f"""
SELECT {', '.join(_CALL_COLS)}, first_file, first_seen, copies FROM (
  SELECT *, file_name AS first_file, file_time AS first_seen,
    count(*) OVER (PARTITION BY {', '.join(_CALL_COLS)}) AS copies,
    row_number() OVER (PARTITION BY {', '.join(_CALL_COLS)} ORDER BY file_time, file_name) AS rn
  FROM call_log) WHERE rn = 1
"""

AGENT_LOGIN_SPANS_SQL = """
SELECT usuario, nombre, campana, sede, substr(fecha, 1, 10) AS fecha,
  trim(string_split(usuhoraentrada, ',')[1]) AS usuhoraentrada,
  trim(string_split(usuhorasalida, ',')[-1]) AS usuhorasalida
FROM agent_logins
"""

DIRECTORY_MOBILES_SQL = f"""
WITH r AS (SELECT {clean_phone('tipodato')} AS p, identificacion, cuenta FROM directory)
SELECT p AS "Dato_Linea", min(identificacion) AS "Documento", cuenta AS "Cuenta", cuenta || '-' AS "Cuenta_Next"
FROM r WHERE regexp_matches(p, '^[0-9]{{1,18}}$')
  AND TRY_CAST(p AS BIGINT) BETWEEN {rules.LABEL_MOBILE[0]} AND {rules.LABEL_MOBILE[1]}
GROUP BY p, cuenta
"""

DIRECTORY_MERGE_SQL = f"""
WITH r AS (
  SELECT identificacion, cuenta, ciudad, depto, {valid_phone('dato')} AS dato, tipodato
  FROM directory WHERE file_name LIKE '%.csv'
)
SELECT identificacion, cuenta, ciudad, depto, dato, tipodato FROM (
  SELECT *, row_number() OVER (PARTITION BY dato, cuenta ORDER BY identificacion NULLS LAST, ciudad NULLS LAST,
    depto NULLS LAST, tipodato NULLS LAST) AS rn FROM r WHERE dato IS NOT NULL) WHERE rn = 1
"""

ACCOUNTS_PER_DEBTOR_SQL = """
WITH r AS (
  SELECT DISTINCT identificacion, replace(cuenta, '-', '') AS a FROM portfolio
  WHERE lower(trim(marca)) IN ('30', 'potencial', 'prechurn', 'castigo')
)
SELECT identificacion AS "Identificacion", string_agg(a || '_', ';' ORDER BY a || '_') AS "Cuentas"
FROM r WHERE a IS NOT NULL AND a <> '' GROUP BY identificacion
"""

CROSS_PORTFOLIO_DEBTORS_SQL = """
WITH r AS (
  SELECT regexp_replace(identificacion, '[\\s.\\-]', '', 'g') AS d, 1 AS p, replace(cuenta, '-', '') AS a FROM portfolio
  UNION ALL
  SELECT regexp_replace(identificacion, '[\\s.\\-]', '', 'g'), 2, replace(cuenta, '-', '') FROM auto_portfolio
  UNION ALL
  SELECT regexp_replace("Identificacion", '[\\s.\\-]', '', 'g'), 3, "Llave" FROM retail_portfolio
)
SELECT d AS debtor_id,
  concat_ws(',', CASE WHEN bool_or(p = 1) THEN 'telecom' END, CASE WHEN bool_or(p = 2) THEN 'auto' END,
            CASE WHEN bool_or(p = 3) THEN 'retail' END) AS portfolios,
  count(DISTINCT CAST(p AS VARCHAR) || '|' || a) AS accounts
FROM r WHERE d IS NOT NULL AND d <> ''
GROUP BY d HAVING count(DISTINCT p) >= 2
"""

_ONE_PER_ACCOUNT = f"""
  SELECT * FROM (
    SELECT *, replace(cuenta, '-', '') AS acct,
      row_number() OVER (PARTITION BY replace(cuenta, '-', '') ORDER BY {PORTFOLIO_ORDER}) AS rn
    FROM portfolio) WHERE rn = 1
"""

DEBT_BAND_DISTRIBUTION_SQL = f"""
WITH acc AS ({_ONE_PER_ACCOUNT}),
g AS (SELECT origen, trunc({amount('Mod_init_cta')})::BIGINT AS gross FROM acc)
SELECT origen, {band('gross')} AS band, count(*) AS accounts, coalesce(sum(gross), 0)::BIGINT AS gross_total
FROM g GROUP BY 1, 2
"""

PORTFOLIO_CONTACTABILITY_SQL = f"""
WITH acc AS ({_ONE_PER_ACCOUNT}),
f AS (
  SELECT origen, lower(trim(marca)) AS stage,
    len(list_filter([{', '.join(valid_phone(_q(c), rules.CAMPAIGN_MOBILE, None) for c in rules.TELECOM_PHONE_COLUMNS)}],
        lambda x: x IS NOT NULL)) > 0 AS m,
    len(list_filter([{', '.join(valid_phone(_q(c), None, rules.CAMPAIGN_LANDLINE) for c in rules.TELECOM_PHONE_COLUMNS)}],
        lambda x: x IS NOT NULL)) > 0 AS l,
    {usable_email('email1')} IS NOT NULL AS e
  FROM acc
)
SELECT origen, stage, count(*) AS accounts, count(*) FILTER (WHERE m) AS with_mobile,
  count(*) FILTER (WHERE l) AS with_landline, count(*) FILTER (WHERE e) AS with_email,
  count(*) FILTER (WHERE NOT m AND NOT l AND NOT e) AS with_none
FROM f GROUP BY 1, 2
"""

SHARED_PHONE_DEBTORS_SQL = f"""
WITH cells AS (SELECT identificacion, replace(cuenta, '-', '') AS acct, UNNEST({PHONE_LIST}) AS cell FROM portfolio),
r AS (SELECT DISTINCT identificacion, acct, {valid_phone('cell', rules.CAMPAIGN_MOBILE, None)} AS phone FROM cells)
SELECT phone, count(DISTINCT identificacion) AS debtors, count(DISTINCT acct) AS accounts
FROM r WHERE phone IS NOT NULL GROUP BY phone HAVING count(DISTINCT identificacion) >= 3
"""


TOP_DEBTORS_BY_DEBT_SQL = f"""
WITH acc AS ({_ONE_PER_ACCOUNT}),
d AS (SELECT origen, identificacion, acct,
        coalesce({net(amount('Mod_init_cta'), discount_pct('descuento'))}, 0) AS net FROM acc),
t AS (SELECT origen, identificacion, sum(net)::BIGINT AS net_total, count(DISTINCT acct) AS accounts
      FROM d GROUP BY origen, identificacion)
SELECT origen, CAST(rank AS INTEGER) AS rank, identificacion, net_total, accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY origen ORDER BY net_total DESC, identificacion ASC NULLS LAST) AS rank
  FROM t) WHERE rank <= 100
"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL computing the same result."""
    return {
        "telecom_sms": TELECOM_SMS_SQL,
        "telecom_email": TELECOM_EMAIL_SQL,
        "touches_sms": TOUCHES_SMS_SQL,
        "touches_email": TOUCHES_EMAIL_SQL,
        "touches_bot": TOUCHES_BOT_SQL,
        "touches_ivr": TOUCHES_IVR_SQL,
        "touches_all": TOUCHES_ALL_SQL,
        "count_file_lines": COUNT_FILE_LINES_SQL,
        "call_log_dedup": CALL_LOG_DEDUP_SQL,
        "agent_login_spans": AGENT_LOGIN_SPANS_SQL,
        "directory_mobiles": DIRECTORY_MOBILES_SQL,
        "directory_merge": DIRECTORY_MERGE_SQL,
        "accounts_per_debtor": ACCOUNTS_PER_DEBTOR_SQL,
        "cross_portfolio_debtors": CROSS_PORTFOLIO_DEBTORS_SQL,
        "debt_band_distribution": DEBT_BAND_DISTRIBUTION_SQL,
        "portfolio_contactability": PORTFOLIO_CONTACTABILITY_SQL,
        "shared_phone_debtors": SHARED_PHONE_DEBTORS_SQL,
        "top_debtors_by_debt": TOP_DEBTORS_BY_DEBT_SQL,
    }
