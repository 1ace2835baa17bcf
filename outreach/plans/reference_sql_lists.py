"""Reference SQL for DuckDB: retail, auto and debtor lists, and the assignment intake.

Like `reference_sql`, written from the business rules independently of the Spark plans. Each constant is
named for the query it computes.
"""

from __future__ import annotations

from outreach import rules
from outreach.plans import reference_sql as rs
from outreach.plans.intake import LOAD_LAYOUT, ORIGIN_PAIRS
from outreach.plans.reference_sql_reports import _NET_AUDIENCE, _label, _map, _one_of
from outreach.plans.retail_auto import AUTO_COLUMNS, AUTO_MESSAGES, RETAIL_COLUMNS
from outreach.spec import DEFAULT_AS_OF

_DAY = DEFAULT_AS_OF.strftime("%d/%m/%Y")


def _lowest(rows: str, key: str, order: str) -> str:
    return f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM ({rows})) WHERE rn = 1)"


def _cells(columns) -> str:
    return "[" + ", ".join(map(rs._q, columns)) + "]"


def _order(*columns: str) -> str:
    return ", ".join(f"{rs._q(c)} NULLS LAST" for c in columns)


# ---------------------------------------------------------------- lists by debtor and account

_NO_PHONES = _order(*[c for c in ("identificacion", "nombrecompleto", "cuenta", "cuenta2", "marca", "origen", "Mod_init_cta", "descuento",
                                  "marca_refinanciado", "tipo_pago", "ciudad", "referencia", "fecha_vencimiento", "fechagestion_contactodirecto",
                                  "fecha_asignacion", "fechapromesa", "customer_type_id", "mejorperfil_mes", "plan")])

TELECOM_BOT_TRIPLES_SQL = f"""
WITH prepared AS ({rs._PREPARED}), aud AS ({_NET_AUDIENCE}),
phones AS (SELECT identificacion, acct, {rs.valid_phone('cell')} AS phone FROM (SELECT *, UNNEST({_cells(rules.TELECOM_BOT_PHONE_COLUMNS)}) AS cell FROM aud)),
slots AS (SELECT identificacion, acct, list_sort(list(DISTINCT phone))[1:9] AS p, row_number() OVER (PARTITION BY identificacion ORDER BY acct) AS place
  FROM phones WHERE phone IS NOT NULL GROUP BY 1, 2),
rows AS (SELECT a.*, p, UNNEST([1, 4, 7]) AS i FROM slots JOIN {_lowest('SELECT * FROM aud', 'identificacion, acct', _NO_PHONES)} a USING (identificacion, acct) WHERE place = 1)
SELECT identificacion, p[i], coalesce(p[i + 1], ''), coalesce(p[i + 2], ''), name, net_units, due_date::VARCHAR, acct, {_label(1, 'origin')}, stage, discount,
  acct_next, mejorperfil_mes FROM rows WHERE p[i] IS NOT NULL
"""

_COUNTED = {name: f"len(list_filter(p, lambda x: x::BIGINT BETWEEN {low} AND {high}))" for name, (low, high) in {
    "mobile": rules.MATRIX_COUNT_MOBILE, "landline": rules.MATRIX_COUNT_LANDLINE}.items()}
_CODES = " || ".join(f"CASE WHEN p[{i}] IS NULL THEN '3' WHEN p[{i}]::BIGINT BETWEEN {rules.MATRIX_COUNT_MOBILE[0]} AND {rules.MATRIX_COUNT_MOBILE[1]} THEN '1' ELSE '2' END"
                     for i in range(1, 14))
PHONE_MATRIX_SQL = f"""
WITH prepared AS ({rs._PREPARED}), live AS (SELECT *, CASE WHEN coalesce(trim(ciudad) = {rs._lit(rules.APPLE_MANUAL_CITY)}, false)
    THEN {rs._lit(rules.APPLE_MANUAL_LABEL)} ELSE stage END AS marca2 FROM prepared WHERE stage IS DISTINCT FROM '{rules.WRITTEN_OFF_STAGE}'),
phones AS (SELECT acct, {rs.valid_phone('cell', rules.CAMPAIGN_MOBILE, rules.MATRIX_LANDLINE)} AS phone FROM (SELECT *, UNNEST({rs.PHONE_LIST}) AS cell FROM live)),
slots AS (SELECT acct, list_sort(list(DISTINCT phone))[1:13] AS p FROM phones WHERE phone IS NOT NULL GROUP BY 1)
SELECT identificacion, acct, acct_next, {', '.join(f"coalesce(p[{i}], '')" for i in range(1, 14))}, stage, marca2, origin, net_units, name, referencia, discount,
  CASE WHEN {_COUNTED['mobile']} > 0 THEN 'SI TIENE' ELSE 'NO TIENE' END, {_COUNTED['mobile']},
  CASE WHEN {_COUNTED['landline']} > 0 THEN 'SI TIENE' ELSE 'NO TIENE' END, {_COUNTED['landline']}, {_CODES}
FROM slots JOIN {_lowest('SELECT * FROM live', 'acct', _NO_PHONES)} USING (acct)
"""

# ---------------------------------------------------------------- retail credits

_RETAIL = f"""retail AS (SELECT * FROM (SELECT *, TRY_CAST(trim("Dias_Mora") AS INTEGER) AS days FROM retail_portfolio)
  WHERE lower(trim("PAGO_REAL")) = 'no ha pagado' AND NOT "ULTIMO_PERFIL_MES" IN {rs._in(rules.RETAIL_EXCLUDED_PROFILES)} AND {rs.amount('"HONORARIO_REAL"')} IS NOT NULL)"""

RETAIL_BOT_SQL = f"""
WITH {_RETAIL},
phones AS (SELECT "Identificacion" AS d, "Llave" AS k, {rs.valid_phone('cell')} AS phone FROM (SELECT *, UNNEST({_cells(rules.RETAIL_BOT_PHONE_COLUMNS)}) AS cell FROM retail)),
slots AS (SELECT d, k, list_sort(list(DISTINCT phone))[1:3] AS p, row_number() OVER (PARTITION BY d ORDER BY k) AS place FROM phones WHERE phone IS NOT NULL GROUP BY 1, 2)
SELECT k, d, coalesce(p[1], ''), coalesce(p[2], ''), coalesce(p[3], ''), {rs.clean_name('"Nombre"')},
  CASE WHEN days >= {rules.RETAIL_BRIGADA_FROM} THEN "VALOR_CON_DESCUENTO" ELSE "Pago_Minimo_a_la_fecha" END, "Dias_Mora", '{_DAY}', "Marca", "Credito"
FROM slots JOIN {_lowest('SELECT * FROM retail', '"Identificacion", "Llave"', _order(*[c for c in RETAIL_COLUMNS if c not in rules.RETAIL_BOT_PHONE_COLUMNS]))}
  ON d = "Identificacion" AND k = "Llave" WHERE place = 1
"""

RETAIL_IVR_SQL = f"""
WITH {_RETAIL},
phones AS (SELECT *, {rs.valid_phone('cell')} AS phone FROM (SELECT *, UNNEST({_cells(rules.RETAIL_IVR_PHONE_COLUMNS)}) AS cell FROM retail)
  WHERE "ESTADO_INTERMEDIO_BOT" <> {rs._lit(rules.RETAIL_NOT_HOLDER)} AND coalesce(lower(trim(tipo_pago)) IN ('', 'pago parcial', 'sin pago'), true))
SELECT "Identificacion", "Marca", phone, '', "Credito", '', "Franja", {rs.clean_name('"Nombre"')},
  CASE WHEN days >= {rules.RETAIL_BRIGADA_FROM} THEN 'Brigada' WHEN days BETWEEN 361 AND 365 THEN 'Sin clasificar' ELSE 'Honorarios' END, "Dias_Mora",
  CASE WHEN days >= {rules.RETAIL_BRIGADA_FROM} THEN 'Con Descuento' ELSE 'Sin Descuento' END, "HONORARIO_REAL"
FROM {_lowest('SELECT * FROM phones WHERE phone IS NOT NULL', 'phone', _order('Llave', 'Identificacion', *RETAIL_COLUMNS))}
"""

# ---------------------------------------------------------------- auto loans

_FEE = _map("client", {k: str(v) for k, v in rules.AUTO_FEE_BASIS_POINTS.items()}, "'0'") + "::INTEGER"
_SHARE = _map("range", {k: str(v) for k, v in rules.AUTO_PAYABLE_SHARE.items()}, f"'{rules.AUTO_DEFAULT_SHARE}'") + "::INTEGER"
_AUTO = f"""auto AS (SELECT *, trunc(owed)::BIGINT AS debt, {_FEE} AS fee, {_SHARE} AS share,
    trunc(owed::DECIMAL(20,6) * (10000 + {_FEE})::DECIMAL(6,0) * {_SHARE}::DECIMAL(4,0) / 1000000)::BIGINT AS offer FROM (
  SELECT *, replace(cuenta, '-', '') AS acct, {rs.clean_name('nombrecompleto')} AS name, {rs.amount('deuda_total')} AS owed,
    CASE WHEN coalesce(trim(rango) = '', true) THEN '{rules.AUTO_NULL_RANGE}' ELSE rango END AS range,
    CASE WHEN coalesce(trim(tipo_de_cliente) = '', true) THEN '{rules.AUTO_NULL_CLIENT_TYPE}' ELSE tipo_de_cliente END AS client FROM auto_portfolio))"""
_OPEN = f"NOT mejorperfil_mes IN {rs._in(rules.AUTO_EXCLUDED_PROFILES)} AND NOT proceso_actual IN {rs._in(rules.AUTO_EXCLUDED_PROCESSES)}"
_AUTO_ORDER = "acct, " + _order("identificacion", *AUTO_COLUMNS)


def _auto_list(key: str, amount: str, line=rules.CAMPAIGN_LANDLINE) -> str:
    phones = f"""SELECT *, {rs.valid_phone('cell', rules.CAMPAIGN_MOBILE, line)} AS phone
      FROM (SELECT *, UNNEST({_cells(rules.AUTO_PHONE_COLUMNS)}) AS cell FROM auto WHERE {_OPEN} AND {amount} IS NOT NULL)"""
    return f"WITH {_AUTO}, best AS {_lowest(f'SELECT * FROM ({phones}) WHERE phone IS NOT NULL', key, _AUTO_ORDER)}"


_MESSAGES = ", ".join(rs._lit(m).replace("{placa}", "' || placa || '") for m in AUTO_MESSAGES)
AUTO_SMS_SQL = f"""{_auto_list('acct, phone', 'offer', None)}
SELECT identificacion, acct, fecha_castigo, range, placa, client, offer, estado, '$ ' || format('{{:,}}', offer), name,
  {rs.band('offer', rules.AUTO_BANDS, rules.AUTO_TOP_BAND)}, phone, 'SMS_NORMAL', '{DEFAULT_AS_OF:%H}', '{DEFAULT_AS_OF:%H:%M}', '{_DAY}', debt,
  dias_de_mora, mejorperfil_mes, fee / 100.0, share, {rs.short_name('name')}, {_MESSAGES} FROM best
"""

AUTO_IVR_SQL = f"""{_auto_list('phone', 'offer', None)}
SELECT identificacion, cuenta, phone, range, client, '', fecha_castigo, fecha_ingreso, fechagestion, offer, debt, estado, dias_de_mora, {rs.short_name('name')},
  fee / 100.0, share, CASE WHEN phone::BIGINT < {rules.DIALER_MOBILE_BELOW} THEN 'Celular' ELSE 'Fijo' END FROM best
"""

_OUTSTANDING = f"upper(trim(range)) = '{rules.AUTO_OUTSTANDING_RANGE}'"
AUTO_BOT_SQL = f"""{_auto_list('acct, phone', 'debt', None)}
SELECT CASE WHEN {_OUTSTANDING} THEN 'saldo_insoluto' ELSE 'otros' END, range, identificacion, name, '', phone, debt,
  CASE WHEN {_OUTSTANDING} THEN '{rules.AUTO_OUTSTANDING_RANGE}' ELSE client END, debt, placa, CASE WHEN NOT {_OUTSTANDING} THEN fecha_castigo END, '',
  dias_de_mora, mejorperfil_mes, fee, share FROM best
"""

AUTO_OFFER_SUMMARY_SQL = f"""
WITH {_AUTO}
SELECT range, client, count(*), coalesce(sum(debt), 0)::BIGINT, coalesce(sum(offer), 0)::BIGINT, count(*) FILTER (WHERE offer > {rules.AUTO_BANDS[-1][0]})
FROM {_lowest('SELECT * FROM auto', 'acct', _order('identificacion', *AUTO_COLUMNS))} GROUP BY 1, 2
"""

# ---------------------------------------------------------------- assignment intake


def _repaired_field(n: int) -> str:
    value = f"campo_{n:02d}"
    for first in (17, 41):
        cell, following = f"campo_{first:02d}", f"campo_{first + 1:02d}"
        if n >= first:
            value = (f"CASE WHEN coalesce({following} = '', true) AND contains({cell}, ';') AND len(string_split({cell}, ';')) >= {n - first + 1} "
                     f"THEN nullif(string_split({cell}, ';')[{n - first + 1}], '') ELSE {value} END")
    return value


_LINES = "string_split(\"52_\", ',')"
_REPAIRED = f"""repaired AS (SELECT * REPLACE ({', '.join(f"nullif({_LINES}[{n - 51}], '') AS {rs._q(f'{n}_')}" for n in range(52, 56))},
    nullif(array_to_string({_LINES}[5:], ','), '') AS "56_") FROM (
  SELECT row_number() OVER () AS source_row, {', '.join(f"{_repaired_field(n)} AS {rs._q(f'{n}_')}" for n in range(1, 57))} FROM assignment_raw))"""
_OWN = f"SELECT * FROM repaired WHERE \"3_\" IN {rs._in(rules.ASSIGNMENT_ORIGINS)}"
REPAIR_RAW_ASSIGNMENT_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired"


def _flag_stage(at: int) -> str:
    return _map('"3_"', {o: names[at] for o, names in rules.INTAKE_FLAG_STAGES.items()}, "NULL")


_STAGED = f"""staged AS (SELECT *, CASE WHEN stage = 'Prepotencial' AND "3_" = 'BSCS' AND "12_" IN {rs._in(rules.PREPOTENCIAL_SPECIAL_CAMPAIGNS)}
    THEN 'Prepotencial Especial' WHEN stage IN {rs._in(rules.INTAKE_MERGED_STAGES)} THEN '{rules.INTAKE_MERGED_LABEL}' ELSE stage END AS "53", translate("2_", '.-', '') AS "54"
  FROM (SELECT *, CASE WHEN "5_" = 'Y' THEN {_flag_stage(0)} WHEN "6_" = 'Y' THEN {_flag_stage(1)} WHEN "7_" = 'Y' THEN {_flag_stage(2)}
    WHEN "5_" = 'N' AND "6_" = 'N' AND "7_" = 'N' AND "43_" = 'Y' THEN '{rules.INTAKE_REFINANCED_STAGE}' ELSE "13_" END AS stage FROM ({_OWN})))"""
_PAIR = _map('"3_"', ORIGIN_PAIRS, "NULL")
ASSIGNMENT_CLASSIFY_SQL = f"""
WITH {_REPAIRED}, {_STAGED}
SELECT UNNEST(CASE WHEN "53" = 'Castigo' THEN ['castigo|Multiorigen', 'castigo|' || "3_", 'castigo|' || {_PAIR}] ELSE ['resto|Multiorigen'] END), source_row,
  {', '.join(f'"{n}_"' for n in range(1, 52))}, concat_ws(',', "52_", "53_", "54_", "55_", "56_"), "53", "54", replace(round({rs.amount('"9_"')}, 2)::DECIMAL(24,2)::VARCHAR, '.', ','),
  CASE WHEN {_one_of('trim("42_")', rules.PERSON_CUSTOMER_TYPES)} THEN 'Personas' ELSE 'Negocios' END,
  {rs.band(f'''trunc({rs.amount('"9_"')})''', rules.INTAKE_BANDS)} FROM staged WHERE "53" IS NOT NULL
"""

ASSIGNMENT_CURRENT_ACCOUNTS_SQL = f"""
WITH {_REPAIRED}, {_STAGED}
SELECT "54", translate("1_", '.-', ''), "3_", "53", {rs.amount('"9_"')}::DECIMAL(18,2), assigned, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY "54") AS versions, row_number() OVER (PARTITION BY "54" ORDER BY assigned DESC NULLS LAST, source_row) AS rn
  FROM (SELECT *, TRY_STRPTIME(trim("15_"), '%d/%m/%Y')::DATE AS assigned FROM staged WHERE "54" <> '')) WHERE rn = 1
"""

_VALID_TYPE = "coalesce(TRY_CAST(trim(\"42_\") AS BIGINT) BETWEEN 0 AND 100 AND regexp_matches(trim(\"42_\"), '^[0-9]+$'), false)"
ASSIGNMENT_LOAD_SQL = f"""
WITH {_REPAIRED}
SELECT UNNEST(CASE WHEN NOT {_VALID_TYPE} THEN ['Errores'] WHEN coalesce("7_" = 'Y', false) THEN ['Cargue'] ELSE ['Cargue', 'Multimarca_Cargue'] END), source_row,
  {', '.join("''" if source is None else rs._q(source) for source, _ in LOAD_LAYOUT)} FROM ({_OWN})
"""


def _digits(c: str) -> str:
    return f"regexp_replace(upper(regexp_replace({c}, '\\.0$', '')), '[\\sA-Z*.\\-]', '', 'g')"


def _in_directory(c: str) -> str:
    return " OR ".join(f"coalesce(TRY_CAST({c} AS BIGINT) BETWEEN {a} AND {b}, false)" for a, b in (rules.DIRECTORY_MOBILE, rules.DIRECTORY_LANDLINE))


_CITY = "coalesce(nullif(string_split(\"22_\", '/')[1], ''), 'BOGOTA')"
DIRECTORY_EXTRACT_SQL = f"""
WITH {_REPAIRED},
cells AS (SELECT {_digits('"1_"')} AS d, {_digits('"2_"')} AS a, {_map(_CITY, rules.AREA_DIGITS, 'NULL')} AS area,
  UNNEST([CASE WHEN NOT coalesce(contains("28_", 'VD'), false) THEN "28_" END, {', '.join(f'"{n}_"' for n in (47, 48, 49, 50, 52, 53, 54, 55, 56))}]) AS cell FROM repaired),
phones AS (SELECT d, a, area, {_digits('cell')} AS p FROM cells),
better AS (SELECT d, a, CASE WHEN {_in_directory('p')} THEN p WHEN area IS NULL OR NOT regexp_matches(p, '^[0-9]+$') THEN NULL WHEN length(p) = 7 THEN '60' || area || p
  WHEN length(p) = 8 THEN '60' || p END AS p FROM phones)
SELECT min(d), a, 'BOGOTA', 'BOGOTA', p, 'telefono' FROM better WHERE {_in_directory('p')} GROUP BY a, p
"""


def list_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL computing the same result."""
    return {
        "telecom_bot_triples": TELECOM_BOT_TRIPLES_SQL,
        "phone_matrix": PHONE_MATRIX_SQL,
        "retail_bot": RETAIL_BOT_SQL,
        "retail_ivr": RETAIL_IVR_SQL,
        "auto_sms": AUTO_SMS_SQL,
        "auto_ivr": AUTO_IVR_SQL,
        "auto_bot": AUTO_BOT_SQL,
        "auto_offer_summary": AUTO_OFFER_SUMMARY_SQL,
        "repair_raw_assignment": REPAIR_RAW_ASSIGNMENT_SQL,
        "assignment_classify": ASSIGNMENT_CLASSIFY_SQL,
        "assignment_current_accounts": ASSIGNMENT_CURRENT_ACCOUNTS_SQL,
        "assignment_load": ASSIGNMENT_LOAD_SQL,
        "directory_extract": DIRECTORY_EXTRACT_SQL,
    }
