"""Reference SQL for DuckDB: dialer reports, dialer and bot lists, and portfolio reports.

Like `reference_sql`, written from the business rules independently of the Spark plans. Each constant is
named for the query it computes.
"""

from __future__ import annotations

from outreach import rules
from outreach.plans import reference_sql as rs
from outreach.plans.campaigns import PORTFOLIO_COLUMNS
from outreach.spec import DEFAULT_DIALER_SPEC

_TIME = "'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)?$'"


def _call_time(c: str) -> str:
    s = f"trim({c})"
    return f"TRY_CAST(regexp_extract({s}, {_TIME}, 1) || ' ' || regexp_extract({s}, {_TIME}, 2) AS TIMESTAMP)"


def _one_of(c: str, values) -> str:
    return f"coalesce({c} IN {rs._in(values)}, false)"


def _map(c: str, values: dict[str, str], other: str) -> str:
    return f"CASE {c} " + " ".join(f"WHEN {rs._lit(k)} THEN {rs._lit(v)}" for k, v in values.items()) + f" ELSE {other} END"


# ---------------------------------------------------------------- dialer calls

_LINE = (f"CASE WHEN regexp_matches({rs.clean_phone('phone_number')}, '^[0-9]{{1,18}}$') AND TRY_CAST({rs.clean_phone('phone_number')} AS BIGINT) "
         f"BETWEEN {rules.LABEL_MOBILE[0]} AND {rules.LABEL_MOBILE[1]} THEN 'Celular' ELSE 'Fijo' END")
_DECODED = f"""*, {_call_time('last_local_call_time')} AS t, {_one_of('status', rules.TOUCH_CODES)} AS touch,
  {_one_of('status', rules.EFFECTIVE_CODES)} AS effective, {_LINE} AS line_type,
  {_map('list_id', rules.LIST_CAMPAIGNS, rs._lit(rules.DEFAULT_LIST_CAMPAIGN))} AS campaign,
  CASE WHEN {_one_of('list_id', rules.TRANSACTIONAL_LISTS)} THEN '{rules.TRANSACTIONAL_CHANNEL}' ELSE '{rules.INTERCOM_CHANNEL}' END AS channel"""
_CALLS = f"calls AS (SELECT {_DECODED} FROM ({rs.CALL_LOG_DEDUP_SQL}))"

_STAGE = rs._stage_or_zero("first_name")
CALL_RESULTS_SQL = f"""
SELECT t AS "Ultima Marcacion", {_map('status', {c: d for c, (d, _, _) in rules.CALL_STATUSES.items()}, "'error'")} AS "Estado de Llamada",
  vendor_lead_code AS "Documento",
  CASE campaign WHEN 'PASH' THEN vendor_lead_code || '_' || {_STAGE} || '_' || source_id ELSE source_id END AS "Cuenta",
  list_id AS "Lista - Canal", phone_number AS "Linea",
  CASE campaign WHEN 'PASH' THEN source_id ELSE {_map('title', rules.TITLE_PRODUCTS, "'error'")} END AS "Origen",
  {_STAGE} AS "Marca", last_name AS "FLP", campaign AS "Campana", channel AS "Canal", line_type AS "Tipo de Linea",
  CASE WHEN effective THEN 'Efectivo' ELSE 'No efectivo' END AS "Efectividad"
FROM (SELECT {_DECODED} FROM call_log)
"""

EFFECTIVE_PHONES_SQL = f"""
SELECT "Cuenta", "Documento", "Origen", "Marca", {', '.join(f"coalesce(p[{i}], '') AS phone_{i}" for i in range(1, 31))} FROM (
  SELECT "Cuenta", "Documento", "Origen", "Marca", list_sort(list(DISTINCT "Linea") FILTER (WHERE "Linea" IS NOT NULL)) AS p
  FROM ({CALL_RESULTS_SQL}) WHERE "Efectividad" = 'Efectivo' GROUP BY ALL)
"""

LAST_CALL_PER_ACCOUNT_SQL = f"""
WITH {_CALLS}
SELECT cuenta, t AS last_call, status AS last_status, phone_number AS last_phone, calls, effective_calls FROM (
  SELECT *, replace(source_id, '-', '') AS cuenta, count(*) OVER (PARTITION BY replace(source_id, '-', '')) AS calls,
    count(*) FILTER (WHERE effective) OVER (PARTITION BY replace(source_id, '-', '')) AS effective_calls,
    row_number() OVER (PARTITION BY replace(source_id, '-', '') ORDER BY t DESC, phone_number NULLS LAST, status NULLS LAST) AS rn
  FROM calls WHERE source_id IS NOT NULL AND t IS NOT NULL) WHERE rn = 1
"""

BAD_PHONE_SUPPRESSION_SQL = f"""
WITH {_CALLS}
SELECT {rs.clean_phone('phone_number')} AS phone, count(*) AS calls, count(*) FILTER (WHERE status = 'ADC') AS out_of_service,
  count(*) FILTER (WHERE touch) AS touches, max(t) AS last_call
FROM calls WHERE {rs.clean_phone('phone_number')} <> '' GROUP BY 1 HAVING out_of_service >= 2 AND touches = 0
"""

LATE_FILE_REPORT_SQL = f"""
WITH events AS (
  SELECT 'call_log' AS source_table, file_name, file_time, {_call_time('last_local_call_time')}::DATE AS d FROM call_log
  UNION ALL SELECT 'send_log', file_name, file_time, TRY_STRPTIME(trim("Fecha_Envio"), '%d/%m/%Y')::DATE FROM send_log)
SELECT *, CAST(date_diff('day', last_event, landed::DATE) AS INTEGER) AS lag_days, date_diff('day', last_event, landed::DATE) > 1 AS late FROM (
  SELECT source_table, file_name, count(*) AS rows, min(d) AS first_event, max(d) AS last_event, max(file_time) AS landed FROM events GROUP BY 1, 2)
"""

DAILY_DIALER_KPIS_SQL = f"""
WITH {_CALLS}
SELECT t::DATE AS day, campaign, channel, count(*), count(DISTINCT phone_number), count(DISTINCT replace(source_id, '-', '')),
  count(*) FILTER (WHERE touch), count(*) FILTER (WHERE effective), count(*) FILTER (WHERE status = 'ADC')
FROM calls WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_CONTACTABILITY_SQL = f"""
WITH {_CALLS}
SELECT hour(t), line_type, count(*), count(*) FILTER (WHERE touch), count(*) FILTER (WHERE effective),
  count(*) FILTER (WHERE effective) / count(*)::DOUBLE
FROM calls WHERE t IS NOT NULL GROUP BY 1, 2
"""

CONTACT_RATE_BY_STAGE_SQL = f"""
WITH {_CALLS}, acc AS ({rs._ONE_PER_ACCOUNT}),
per AS (SELECT replace(source_id, '-', '') AS a, count(*) AS n, count(*) FILTER (WHERE effective) AS e FROM calls GROUP BY 1)
SELECT lower(trim(marca)), origen, count(*), count(*) FILTER (WHERE e > 0), sum(n)::BIGINT, sum(e)::BIGINT,
  count(*) FILTER (WHERE e > 0) / count(*)::DOUBLE
FROM per JOIN acc ON a = acct GROUP BY 1, 2
"""

# ---------------------------------------------------------------- touches over time

_TOUCHES = f"""{_CALLS},
nexts AS (SELECT replace(cuenta2, '.', '') AS k, min(replace(cuenta, '-', '')) AS a FROM portfolio GROUP BY 1),
sends AS (SELECT *, TRY_STRPTIME(trim("Fecha_Envio"), '%d/%m/%Y')::DATE AS d, string_split(file_name, '/')[1] AS ch FROM (SELECT DISTINCT * FROM send_log)),
touches AS (SELECT * FROM (
  SELECT replace(source_id, '-', '') AS account, t::DATE AS day, 'IVR' AS channel FROM calls WHERE touch
  UNION ALL SELECT "Cuenta_Next", d, ch FROM sends WHERE ch IN ('SMS', 'BOT')
  UNION ALL SELECT a, d, ch FROM sends JOIN nexts ON k = replace("Cuenta", '.', '') WHERE ch = 'EMAIL')
  WHERE account IS NOT NULL AND day IS NOT NULL)"""

ROLLING_TOUCHES_7D_SQL = f"""
WITH {_TOUCHES}, days AS (SELECT account, day, count(*) AS n FROM touches GROUP BY 1, 2)
SELECT d.account, d.day, d.n, count(*), count(DISTINCT t.channel)::INTEGER
FROM days d JOIN touches t ON d.account = t.account AND t.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2, 3
"""

PROMISE_FOLLOWUP_LIST_SQL = f"""
WITH {_TOUCHES}, acc AS ({rs._ONE_PER_ACCOUNT}),
last AS (SELECT account, max(day) AS last_touch FROM touches WHERE day < {rs.AS_OF_DATE} GROUP BY 1)
SELECT acct, identificacion, {rs.parse_date('fechapromesa')} AS p, CAST(date_diff('day', {rs.AS_OF_DATE}, p) AS INTEGER), last_touch,
  list_min([{', '.join(rs.valid_phone(rs._q(c), rules.CAMPAIGN_MOBILE, None) for c in rules.TELECOM_PHONE_COLUMNS)}])
FROM acc LEFT JOIN last ON acct = account
WHERE p BETWEEN {rs.AS_OF_DATE} AND {rs.AS_OF_DATE} + 3 AND coalesce(last_touch < {rs.AS_OF_DATE} - 2, true)
"""

# ---------------------------------------------------------------- dialer and bot lists

_LAST_CONTACT = ("coalesce(CASE WHEN regexp_matches(substr(trim(fechagestion_contactodirecto), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                 f"THEN TRY_STRPTIME(substr(trim(fechagestion_contactodirecto), 1, 10), '%Y-%m-%d')::DATE END, DATE '{rules.LAST_CONTACT_DEFAULT}')")
_PHONE_LINE = f"CASE WHEN phone::BIGINT < {rules.DIALER_MOBILE_BELOW} THEN 'Celular' ELSE 'Fijo' END"
_OVERDUE = f"CAST(date_diff('day', due_date, {rs.AS_OF_DATE}) AS INTEGER)"


def _label(i: int, other: str) -> str:
    return _map("origin", {origin: labels[i] for origin, labels in rules.ORIGIN_LABELS.items()}, other)


def _per_phone(prepared: str, audience: str, key: str, columns=rules.TELECOM_PHONE_COLUMNS, line=rules.CAMPAIGN_LANDLINE, where: str = "true") -> str:
    """The lowest audience row for each `key`, which includes the phone."""
    cells = "[" + ", ".join(map(rs._q, columns)) + "]"
    return f"""WITH prepared AS ({prepared}), aud AS ({audience}),
phones AS (SELECT *, {rs.valid_phone('cell', rules.CAMPAIGN_MOBILE, line)} AS phone
  FROM (SELECT *, {_LAST_CONTACT} AS last_contact, UNNEST({cells}) AS cell FROM aud) WHERE {where}),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY acct, {rs.PORTFOLIO_ORDER}) AS rn
  FROM phones WHERE phone IS NOT NULL) WHERE rn = 1)"""


_NOT_TODAY = f"last_contact <> {rs.AS_OF_DATE}"
TELECOM_IVR_SQL = f"""{_per_phone(rs._PREPARED, rs._AUDIENCE, 'phone', where=_NOT_TODAY)}
SELECT identificacion, cuenta, phone, origin, stage, '', due_date::VARCHAR, fecha_asignacion, last_contact::VARCHAR, net_units, marca2, discount,
  pay_type, {_OVERDUE}, {rs.short_name('name')}, {_PHONE_LINE} FROM best
"""

_PLAIN_STAGE = rs._PREPARED.replace("coalesce(upper(trim(marca_refinanciado)) = 'REFINANCIADO', false)", "false")
_DIALER_STAGES = rs._AUDIENCE.replace(rs.ALL_STAGES_SQL, rs._in(DEFAULT_DIALER_SPEC.stage_set()))
TELECOM_DIALER_SQL = f"""{_per_phone(_PLAIN_STAGE, _DIALER_STAGES, 'phone', where=_NOT_TODAY)}
SELECT phone, '', '', '', identificacion, origin, '', cuenta, stage, {_OVERDUE}, discount, {_PHONE_LINE} FROM best
"""

_NET_AUDIENCE = rs._AUDIENCE.replace("gross_units IS NOT NULL", "net_units IS NOT NULL")
TELECOM_BOT_SINGLE_SQL = f"""{_per_phone(rs._PREPARED, _NET_AUDIENCE, 'acct, phone', rules.TELECOM_BOT_PHONE_COLUMNS)}
SELECT stage, identificacion, name, '', phone, net_units, {_label(1, 'origin')}, {_label(2, rs._lit(rules.DEFAULT_SERVICE_ACTION))}, {_OVERDUE},
  {_label(3, rs._lit(rules.DEFAULT_ROUTING_CODE))}, acct, acct_next, discount, due_date::VARCHAR, origin, mejorperfil_mes FROM best
"""

CAMPAIGN_PREVIEW_SQL = f"""
WITH list AS ({rs.TELECOM_SMS_SQL}),
per AS (SELECT "Edad_Mora" AS s, "CRM" AS o, "DEUDA_REAL" AS g, row_number() OVER (PARTITION BY "Cuenta_Next" ORDER BY "Dato_Contacto") = 1 AS first FROM list),
grid AS (SELECT s, o, 0 AS a, 0 AS g, 0 AS n FROM (SELECT UNNEST({list(s for s in rules.ALL_STAGES if s != 'otros')}) AS s), (SELECT UNNEST({list(rules.ORIGINS)}) AS o)
  UNION ALL SELECT s, o, first::INT, CASE WHEN first THEN g ELSE 0 END, 1 FROM per)
SELECT CASE WHEN grouping(s) = 1 THEN 'Total' ELSE s END, CASE WHEN grouping(o) = 1 THEN 'Total' ELSE o END, sum(a)::BIGINT, coalesce(sum(g), 0)::BIGINT, sum(n)::BIGINT
FROM grid GROUP BY CUBE (s, o)
"""

# ---------------------------------------------------------------- portfolio reports

CAMPAIGN_EXCLUSION_AUDIT_SQL = f"""
WITH prepared AS ({rs._PREPARED}),
acc AS (SELECT *, len(list_distinct([{', '.join(rs.valid_phone(rs._q(c), rules.CAMPAIGN_MOBILE, None) for c in rules.TELECOM_PHONE_COLUMNS)}])) AS mobiles FROM (
  SELECT *, row_number() OVER (PARTITION BY acct ORDER BY {rs.PORTFOLIO_ORDER}) AS rn FROM prepared) WHERE rn = 1)
SELECT acct, CASE WHEN NOT {_one_of('stage', rules.ALL_STAGES + tuple(rules.STAGE_ADDITIONS.values()))} THEN 'stage'
  WHEN NOT {_one_of('origin', rules.ORIGINS)} THEN 'origin' WHEN NOT unpaid THEN 'paid' WHEN coalesce(trim(reference) = '', true) THEN 'reference'
  WHEN gross_units IS NULL THEN 'amount' WHEN mobiles = 0 THEN 'no_mobile' ELSE 'selected' END, mobiles::INTEGER FROM acc
"""

_CONFLICTS = ", ".join(f"CASE WHEN count(DISTINCT {rs._q(c)}) + max(({rs._q(c)} IS NULL)::INT) > 1 THEN {rs._lit(c)} END" for c in PORTFOLIO_COLUMNS)
PORTFOLIO_DUPLICATES_SQL = f"""
SELECT replace(cuenta, '-', '') AS a, count(*), count(DISTINCT portfolio), list_sort(list_filter([{_CONFLICTS}], lambda x: x IS NOT NULL))
FROM portfolio GROUP BY 1 HAVING count(*) > 1
"""

DEBTOR_MASTER_SQL = f"""
WITH r AS (SELECT trim(identificacion) AS d, nullif({rs.clean_name('nombrecompleto')}, '') AS n, replace(cuenta, '-', '') AS a,
  [{', '.join(rs.valid_phone(rs._q(c), rules.CAMPAIGN_MOBILE, None) for c in rules.TELECOM_PHONE_COLUMNS)}] AS m FROM portfolio WHERE trim(identificacion) <> ''),
best AS (SELECT d, n AS name, row_number() OVER (PARTITION BY d ORDER BY count(*) DESC, n) AS rn FROM r WHERE n IS NOT NULL GROUP BY d, n)
SELECT r.d, name, {rs.short_name('name')}, count(DISTINCT n), count(DISTINCT a), len(list_distinct(flatten(list(m))))
FROM r LEFT JOIN best ON r.d = best.d AND rn = 1 GROUP BY r.d, name
"""


def report_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL computing the same result."""
    return {
        "call_results": CALL_RESULTS_SQL,
        "effective_phones": EFFECTIVE_PHONES_SQL,
        "last_call_per_account": LAST_CALL_PER_ACCOUNT_SQL,
        "bad_phone_suppression": BAD_PHONE_SUPPRESSION_SQL,
        "late_file_report": LATE_FILE_REPORT_SQL,
        "daily_dialer_kpis": DAILY_DIALER_KPIS_SQL,
        "hourly_contactability": HOURLY_CONTACTABILITY_SQL,
        "contact_rate_by_stage": CONTACT_RATE_BY_STAGE_SQL,
        "rolling_touches_7d": ROLLING_TOUCHES_7D_SQL,
        "promise_followup_list": PROMISE_FOLLOWUP_LIST_SQL,
        "telecom_ivr": TELECOM_IVR_SQL,
        "telecom_dialer": TELECOM_DIALER_SQL,
        "telecom_bot_single": TELECOM_BOT_SINGLE_SQL,
        "campaign_preview": CAMPAIGN_PREVIEW_SQL,
        "campaign_exclusion_audit": CAMPAIGN_EXCLUSION_AUDIT_SQL,
        "portfolio_duplicates": PORTFOLIO_DUPLICATES_SQL,
        "debtor_master": DEBTOR_MASTER_SQL,
    }
