"""Business rule values used by the campaign, intake and feedback jobs.

Everything here is plain data. Jobs take these as defaults and accept replacements, so a
changed phone range or a new dialer list is a configuration change, not a code change.
"""

from __future__ import annotations

# Stage groups a campaign audience can be chosen by; stage names are lower-case.
STAGE_GROUPS: dict[str, tuple[str, ...]] = {
    "0 - 30": ("0", "30"),
    "60 - 210": ("60", "90", "120", "150", "180", "210"),
    "Especiales": ("prechurn", "potencial", "churn", "preprovision", "provision", "prepotencial"),
}
# Every stage a telecom portfolio row can carry, in the order reports list them.
ALL_STAGES: tuple[str, ...] = (
    STAGE_GROUPS["0 - 30"] + STAGE_GROUPS["60 - 210"] + STAGE_GROUPS["Especiales"] + ("castigo", "otros")
)
STAGE_GROUPS["Todo"] = ALL_STAGES
STAGE_GROUPS["Todo - Castigo"] = tuple(s for s in ALL_STAGES if s != "castigo")
# Selecting a stage also selects the stage that rows of that family are re-labelled with.
STAGE_ADDITIONS: dict[str, str] = {
    "potencial": "potencial a castigar",
    "prepotencial": "prepotencial especial",
    "otros": "apple manual",
}
WRITTEN_OFF_STAGE = "castigo"
REFINANCED_STAGE = "potencial a castigar"

# The four origins (product lines) of the telecom portfolio.
ORIGINS: tuple[str, ...] = ("ASCARD", "BSCS", "RR", "SGA")
ORIGIN_GROUPS: dict[str, tuple[str, ...]] = {"Todo": ORIGINS}

# Discount cells that mean "no discount".
NO_DISCOUNT_TOKENS: tuple[str, ...] = ("0%", "0", "N/A", "SIN DESCUENTO")
# Payment types that still owe money; a blank payment type reads as "Sin Pago".
UNPAID_TYPES: tuple[str, ...] = ("pago parcial", "sin pago")
APPLE_MANUAL_CITY = "ASIGNACION_MANUAL_APPLE"
APPLE_MANUAL_LABEL = "Apple Manual"
LAST_CONTACT_DEFAULT = "2000-04-30"

# Inclusive phone ranges. Each job family has its own bounds; keep them apart.
CAMPAIGN_MOBILE = (3000000009, 3599999999)
CAMPAIGN_LANDLINE = (6010000009, 6089999999)
MATRIX_LANDLINE = (6010000000, 6089999999)
MATRIX_COUNT_MOBILE = (3000000009, 3599999999)
MATRIX_COUNT_LANDLINE = (6000000009, 6599999999)
DIRECTORY_MOBILE = (3000000001, 3599999998)
DIRECTORY_LANDLINE = (6010000000, 6089999998)
# Line-type labels on call results: a number in this range is "Celular", anything else "Fijo".
LABEL_MOBILE = (300000000, 3599999999)
# Dialer lists label a number "Celular" when below this value.
DIALER_MOBILE_BELOW = 6000000000

# Email placeholders: an address containing any of these anywhere is not usable.
EMAIL_PLACEHOLDERS: tuple[str, ...] = (
    "notiene", "nousa", "nobrinda", "000@00.com.co", "nolorecuerda", "notengo", "noposee",
    "nosirve", "notien", "noutili", "nomanej", "nolegust", "nohay", "nocorreo", "noindic",
    "@gamil", "pendienteconfirmar", "sincorreo", "pendienteporcrearclaro", "correo.claro",
    "crearclaro",
)

# Auto-loan outcomes that close a loan for campaigns (compared exactly; NULL also excludes).
AUTO_EXCLUDED_PROFILES: tuple[str, ...] = (
    "Acuerdo de Pago Cuotas", "Acuerdo de Pago Total", "Contacto Titular con PP", "Ya Pago",
    "Numero Errado", "Dacion en Tramite", "Dacion Legalizado",
)
# The email list still writes to loans whose phone is wrong.
AUTO_EMAIL_EXCLUDED_PROFILES: tuple[str, ...] = tuple(
    p for p in AUTO_EXCLUDED_PROFILES if p != "Numero Errado"
)
AUTO_EXCLUDED_PROCESSES: tuple[str, ...] = (
    "CAPTURADO", "RECLAMACION SEGURO", "LIQUIDACION PATRIMONIAL", "DACION", "PROCESO SUSPENDIDO",
    "PROCESO EN REORGANIZACION",
)
# Retail outcomes that close a credit for campaigns.
RETAIL_EXCLUDED_PROFILES: tuple[str, ...] = (
    "Dificultad de Pago", "No Asume Deuda", "Numero Errado", "Reclamacion",
)
RETAIL_NOT_HOLDER = "USUARIO NO ES TITULAR"
RETAIL_UNPAID = "no ha pagado"
# Choosing this product value selects every credit, whatever its product, store or age band.
RETAIL_ALL_PRODUCTS = "Todos"
# Retail tiers by days overdue.
RETAIL_BRIGADA_FROM = 366

# Dialer status codes: description, effective contact, counts as a touch.
CALL_STATUSES: dict[str, tuple[str, bool, bool]] = {
    "PM": ("Se inicia mensaje y cuelga", True, True),
    "SVYEXT": ("Llamada transferida al agente", True, True),
    "XFER": ("Se reprodujo mensaje completo", True, True),
    "SVYHU": ("Cuelga durante una transferencia", True, True),
    "AB": ("Buzon de voz lleno", False, True),
    "AA": ("Maquina contestadora", False, True),
    "PU": ("Cuelga llamada", False, True),
    "ADC": ("Numero fuera de servicio", False, False),
    "DROP": ("No contesta", False, False),
    "NA": ("No contesta", False, False),
    "NEW": ("Contacto sin marcar", False, False),
    "PDROP": ("Error desde el operador", False, False),
}
UNKNOWN_STATUS = "error"
OUT_OF_SERVICE_STATUS = "ADC"
EFFECTIVE_CODES = tuple(c for c, (_, eff, _t) in CALL_STATUSES.items() if eff)
TOUCH_CODES = tuple(c for c, (_, _e, touch) in CALL_STATUSES.items() if touch)

# Dialer lists: which portfolio (campaign) they belong to and which are transactional.
LIST_CAMPAIGNS: dict[str, str] = {"5401": "GMAC", "4251": "GMAC", "4181": "PASH", "4186": "PASH"}
DEFAULT_LIST_CAMPAIGN = "CLARO"
RETAIL_CAMPAIGN = "PASH"
TRANSACTIONAL_LISTS: tuple[str, ...] = (
    "4000", "4041", "4061", "4081", "4101", "4121", "4141", "4161", "4181", "4186", "4191",
    "4196", "4251", "5421", "5441",
)
TRANSACTIONAL_CHANNEL = "Transacccional"
INTERCOM_CHANNEL = "IVR Intercom"
# Lists with a known campaign or channel rule; any other list id is unknown to attribution.
KNOWN_LISTS: tuple[str, ...] = tuple(sorted(set(TRANSACTIONAL_LISTS) | set(LIST_CAMPAIGNS)))
# Calls before this day predate the dialer exports this data covers.
CALL_SPAN_START = "2026-10-01"
# Origin codes as the dialer writes them in `title`.
TITLE_PRODUCTS: dict[str, str] = {"ASCA": "Equipo", "RR": "Hogar", "SGA": "Negocios", "BSCS": "Postpago"}
UNKNOWN_TITLE = "error"

# Origin labels: SMS/email product name, bot product name, service action, routing code.
ORIGIN_LABELS: dict[str, tuple[str, str, str, str]] = {
    "BSCS": ("Postpago", "Linea Movil", "suspension", "P009-4"),
    "RR": ("Hogar", "Hogar", "suspension", "P009-5"),
    "SGA": ("Negocios", "Negocios", "suspension", "P009-6"),
    "ASCARD": ("Equipo", "Equipo", "bloqueo", "P009-7"),
}
DEFAULT_SERVICE_ACTION = "suspension"
DEFAULT_ROUTING_CODE = "P009-"

# Amount bands: inclusive upper bound and label; amounts above the last bound take the final label.
TELECOM_BANDS: tuple[tuple[int, str], ...] = (
    (20000, "1 Menos a 20 mil"),
    (50000, "2 Entre 20 a 50 mil"),
    (100000, "3 Entre 50 a 100 mil"),
    (150000, "4 Entre 100 a 150 mil"),
    (200000, "5 Entre 150 mil a 200 mil"),
    (300000, "6 Entre 200 mil a 300 mil"),
    (500000, "7 Entre 300 mil a 500 mil"),
    (1000000, "8 Entre 500 mil a 1 Millón"),
    (2000000, "9 Entre 1 a 2 millones"),
)
TELECOM_TOP_BAND = "9.1 Mayor a 2 millones"
# Intake writes the same bands without the accent.
INTAKE_BANDS: tuple[tuple[int, str], ...] = tuple(
    (bound, label.replace("Millón", "Millon")) for bound, label in TELECOM_BANDS
)
# Auto loans use ten-million steps: "1 Menos a 10 millones", "2 Entre 10 a 20 millones", ...
AUTO_BAND_STEP = 10_000_000
AUTO_BANDS: tuple[tuple[int, str], ...] = ((AUTO_BAND_STEP, "1 Menos a 10 millones"),) + tuple(
    (AUTO_BAND_STEP * i, f"{i} Entre {10 * (i - 1)} a {10 * i} millones") for i in range(2, 10)
)
AUTO_TOP_BAND = "9.1 Mayor a 90 millones"

# Auto settlement offer: fee in basis points by client type, payable share (percent) by range.
AUTO_FEE_BASIS_POINTS: dict[str, int] = {"Integral": 1428, "Comercial": 123}
AUTO_PAYABLE_SHARE: dict[str, int] = {"SALDO INSOLUTO": 65, "R1": 90, "R2": 80, "R3": 45, "R4": 28}
AUTO_DEFAULT_SHARE = 100
AUTO_NULL_CLIENT_TYPE = "Nulo"
AUTO_NULL_RANGE = "NULO"
AUTO_OUTSTANDING_RANGE = "SALDO INSOLUTO"

# Intake: customer types that are people; every other type is a business.
PERSON_CUSTOMER_TYPES: tuple[str, ...] = ("81", "84", "87")
VALID_CUSTOMER_TYPE_RANGE = (0, 100)
# Campaign names that turn a Prepotencial account into "Prepotencial Especial".
PREPOTENCIAL_SPECIAL_CAMPAIGNS: tuple[str, ...] = (
    "PrePotencial Convergente Masivo_2", "PrePotencial Convergente Pyme_2",
)
# Stage names by origin family when a flag is set: (potential, pre-potential, written off).
INTAKE_FLAG_STAGES: dict[str, tuple[str, str, str]] = {
    "BSCS": ("Potencial", "Prepotencial", "Castigo"),
    "RR": ("Churn", "Prechurn", "Castigo"),
    "SGA": ("Churn", "Prechurn", "Castigo"),
    "ASCARD": ("Provision", "Preprovision", "Castigo"),
}
INTAKE_REFINANCED_STAGE = "Potencial a Castigar"
INTAKE_MERGED_STAGES: tuple[str, ...] = ("120", "150", "180")
INTAKE_MERGED_LABEL = "120 - 180"
INTAKE_WRITTEN_OFF = "Castigo"

# Landline area digits by city or department, keyed by the text before the first "/".
AREA_DIGITS: dict[str, str] = {
    "BOGOTA": "1", "CUNDINAMARCA": "1", "SOACHA": "1",
    "CAUCA": "2", "NARIÑO": "2", "VALLE": "2", "CALI": "2", "JAMUNDI": "2", "JAMUNDÍ": "2",
    "ANTIOQUIA": "4", "BARRANQUILLA": "4", "CORDOBA": "4", "CHOCO": "4", "MEDELLÍN": "4", "MEDELLIN": "4",
    "ATLANTICO": "5", "BOLIVAR": "5", "CESAR": "5", "LA GUAJIRA": "5", "MAGDALENA": "5", "SUCRE": "5",
    "CALDAS": "6", "QUINDIO": "6", "RISARALDA": "6",
    "ARAUCA": "7", "NORTE DE SANTANDER": "7", "SANTANDER": "7",
    "AMAZONAS": "8", "BOYACA": "8", "CASANARE": "8", "CAQUETA": "8", "GUAVIARE": "8", "GUAINIA": "8",
    "HUILA": "8", "META": "8", "TOLIMA": "8", "PUTUMAYO": "8", "SAN ANDRES": "8", "VAUPES": "8",
    "VICHADA": "8",
}
DEFAULT_AREA_CITY = "BOGOTA"

# Contact columns read by each job family.
TELECOM_PHONE_COLUMNS: tuple[str, ...] = tuple(f"celular{i}" for i in range(1, 11)) + (
    "fijo1", "fijo2", "fijo3", "min",
)
TELECOM_BOT_PHONE_COLUMNS: tuple[str, ...] = TELECOM_PHONE_COLUMNS[:-1]
AUTO_PHONE_COLUMNS: tuple[str, ...] = tuple(f"celular{i}" for i in range(1, 11))
RETAIL_BOT_PHONE_COLUMNS: tuple[str, ...] = ("Telefono_Bot_1", "Telefono_Bot_2")
RETAIL_IVR_PHONE_COLUMNS: tuple[str, ...] = ("Telefono1", "Telefono2")
ASSIGNMENT_PHONE_FIELDS: tuple[int, ...] = (47, 48, 49, 50, 52, 53, 54, 55, 56, 28)
ASSIGNMENT_ORIGINS = ORIGINS
