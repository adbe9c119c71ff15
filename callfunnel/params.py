"""Business constants of the campaign account.

Every value here is a parameter of the bank's contract with the contact centre: which products
belong to which campaign, which products and load types are in scope, how free-text campaign
labels are spelled, the unit tariffs and the fee formula.  Operators take them as keyword
arguments defaulting to these values, so a different account can pass its own.
"""

from __future__ import annotations

import datetime as dt

# Default reporting date: the last day present in the data set.
DEFAULT_AS_OF = dt.date(2026, 3, 18)

# Campaign names.
AVANCE = "AVANCE"
REFINANCIAMIENTO = "REFINANCIAMIENTO"
TDC_TITULAR = "TDC TITULAR"
TDC_ADICIONAL = "TDC ADICIONAL"
CARD_CAMPAIGNS = (TDC_TITULAR, TDC_ADICIONAL)

# Product ids of each campaign (dialler products); every other product has no campaign.
CAMPAIGN_PRODUCTS = {
    TDC_TITULAR: (785, 784, 740, 499),
    TDC_ADICIONAL: (444,),
    REFINANCIAMIENTO: (569, 761, 762, 589, 760, 588),
    AVANCE: (585, 325, 333),
}

# Work orders whose activity is reported.
ACTIVITY_WORK_ORDERS = (1220022, 1220005, 1220006, 1220007, 1220056, 1320025, 1220055, 1320030)
# Products excluded from activity.
ACTIVITY_EXCLUDED_PRODUCTS = (763, 879, 872, 685, 321, 288, 257)

# Lead loads: campaign load types and products excluded from loads.
LOAD_TYPES = (1, 7)
LOAD_EXCLUDED_PRODUCTS = (763, 735, 685, 36, 27, 321, 221, 872, 222, 201, 848, 742, 786, 792)

# Token that identifies the bank served in product and client names.
CLIENT_TOKEN = "AURORA"

# Commission campaigns in scope, as normalised text before aliasing.
SALES_CAMPAIGNS = (
    "REFINANCIAMIENTO", "AVANCE", "TDC", "TDC TITULAR", "TDC ADICIONAL", "TC TITULAR",
    "TC ADICIONAL",
)
# Commission campaigns renamed after the scope filter.
SALES_RENAMES = {"TC TITULAR": TDC_TITULAR, "TC ADICIONAL": TDC_ADICIONAL}
# Generic card label that cannot be placed under one campaign.
GENERIC_CARD = "TDC"

# Canonical campaign names for spellings used in commission and work-order files.  Any other
# normalised text is already canonical.
CAMPAIGN_ALIASES = {
    "AVANCE EXTERNO": "AVANCE",
    "PAGO FLEXIBLE": "REFINANCIAMIENTO",
    "TC TITULAR": "TDC TITULAR",
    "TC ADICIONAL": "TDC ADICIONAL",
    "PLAN ZERO": "PLAN ZERO OPERA",
    "SEGUROS DESGRAVAMEN AVANCE": "SEG. DESGRAVAMEN",
}

# Billing work order of each product line, by canonical product name.
WORK_ORDERS = (
    ("PLAN ZERO PER", 1320030),
    ("TDC ADICIONAL", 1220056),
    ("TDC TITULAR", 1220055),
    ("REFINANCIAMIENTO", 1220007),
    ("AVANCE", 1220005),
)

# Header patterns of the bank's own extracts, per source and declared column, in match order.
# A header matches when it contains the pattern after accents are removed, underscores become
# spaces and case is ignored.
SOURCE_HEADER_PATTERNS = {
    "billing_lines": {
        "line_id": ("ID LINEA", "LINE ID"),
        "work_order": ("OT",),
        "service_month": ("MES DEL SERVICIO",),
        "service_year": ("AÑO DEL SERVICIO", "ANO DEL SERVICIO"),
        "provisioned": ("IMPTE PROVISION",),
        "invoiced": ("IMPTE FACT",),
        "client_name": ("CLIENTE",),
        "portfolio": ("CARTERA", "CAMPAÑA"),
    },
    "lead_loads": {
        "records": ("NREGISTROS", "REGISTROS"),
        "load_type": ("ID CARGA ARCHIVO",),
        "product_id": ("ID PRODUCTO",),
        "period": ("PERIODO",),
    },
    "client_ledger": {"day": ("FECHA",), "office_code": ("OFICINA",)},
}
# Declared columns that may be missing from an extract (read as null).
OPTIONAL_SOURCE_COLUMNS = {
    "billing_lines": ("line_id", "client_name", "portfolio"),
    "client_ledger": ("office_code", "reported_at"),
}
# Headers of the commission workbooks, and the sheet that holds their rows.
COMMISSION_HEADERS = {"agent_code": "CODIGO USUARIO", "period": "PERIODO", "campaign": "TIPO",
                      "units": "Q", "amount": "MONTO"}
COMMISSION_SHEET = "base"
# Columns over which a database extract is split into parallel reads.
SOURCE_SPLIT_COLUMNS = {
    "agent_activity": "loaded_at",
    "agent_commissions": "booked_at",
    "lead_loads": "load_id",
    "client_ledger": "day",
    "billing_lines": "line_id",
    "quality_reviews": "review_id",
    "product_groups": "product_id",
    "product_work_orders": "product_id",
    "rate_responses": "response_id",
}

# Ledger measure roles, in output order, with the column each role reads in the bank's table.
LEDGER_ROLE_COLUMNS = (
    ("av_o", "avance_externo_nro_op"),
    ("av_m", "avance_externo_monto_mm"),
    ("seg_o", "seguros_desgravamen_avance_nro_op"),
    ("pf_o", "pago_flexible_nro_op"),
    ("pf_m", "pago_flexible_monto_mm"),
    ("pz_o", "plan_zero_nro_op"),
    ("per", "per_nro_op"),
    ("tc_t", "tc_titular"),
    ("tc_a", "tc_adicional"),
    ("tc_d", "tc_digital"),
    ("tsys", "tc_tsys"),
)
LEDGER_ROLES = tuple(role for role, _ in LEDGER_ROLE_COLUMNS)

# Header token rules of each ledger role: (required tokens, excluded tokens, alternate tokens).
LEDGER_TOKEN_RULES = (
    ("av_o", ("NRO",), ("SEGUROS",), ("AVANCE EXTERNO", "NRO")),
    ("av_m", ("AVANCE", "MONTO"), ("SEGUROS",), ("AVANCE EXTERNO", "MONTO")),
    ("seg_o", ("SEGUROS", "NRO"), (), ("DESGRAVAMEN", "NRO")),
    ("pf_o", ("PAGO FLEXIBLE", "NRO"), (), ("REFINANCIAMIENTO", "NRO")),
    ("pf_m", ("PAGO FLEXIBLE", "MONTO"), (), ("REFINANCIAMIENTO", "MONTO")),
    ("pz_o", ("PLAN ZERO", "NRO"), (), None),
    ("per", ("PER", "NRO"), (), None),
    ("tc_t", ("TDC", "TITULAR"), (), ("TC", "TITULAR")),
    ("tc_a", ("TDC", "ADICIONAL"), (), ("TC", "ADICIONAL")),
    ("tc_d", ("TDC", "DIGITAL"), (), ("TC", "DIGITAL")),
    ("tsys", ("TC", "TSYS"), (), None),
)

# Monthly ledger figures reported per product: (product, operations role, amount role).
# Cards report no amount, so their count stands in; Plan Zero reports its PER count.
CLIENT_FIGURES = (
    ("AVANCE", "av_o", "av_m"),
    ("REFINANCIAMIENTO", "pf_o", "pf_m"),
    ("TDC TITULAR", "tc_t", "tc_t"),
    ("TDC ADICIONAL", "tc_a", "tc_a"),
    ("PLAN ZERO PER", "pz_o", "per"),
)

# The bank's operations figure of each dialler campaign.
CAMPAIGN_OPERATIONS = (
    ("AVANCE", "av_o"),
    ("REFINANCIAMIENTO", "pf_o"),
    ("TDC TITULAR", "tc_t"),
    ("TDC ADICIONAL", "tc_a"),
)

# Unit tariffs in pesos per reported operation: (product, ledger role, tariff), in invoice order.
TARIFFS = (
    ("AVANCE", "av_o", 15438.801056),
    ("SEG. DESGRAVAMEN", "seg_o", 12973.7824),
    ("REFINANCIAMIENTO", "pf_o", 15197.5697895),
    ("PLAN ZERO OPERA", "pz_o", 24123.12665),
    ("PLAN ZERO PER", "per", 38597.00264),
    ("TDC TITULAR", "tc_t", 28947.75198),
    ("TDC ADICIONAL", "tc_a", 33772.37731),
    ("TC DIGITAL", "tc_d", 33772.37731),
    ("TC TSYS", "tsys", 0.0),
)
# Fixed monthly charges of the tariff invoice, in pesos: back office and web.
BACK_OFFICE_CHARGE = 8_000_000
WEB_CHARGE = 10_000_000

# Products of the monthly mix, with their ledger role.
MIX_PRODUCTS = (
    ("AVANCE", "av_o"),
    ("SEG. DESGRAVAMEN", "seg_o"),
    ("REFINANCIAMIENTO", "pf_o"),
    ("PLAN ZERO OPERA", "pz_o"),
    ("PLAN ZERO PER", "per"),
    ("TDC TITULAR", "tc_t"),
    ("TDC ADICIONAL", "tc_a"),
    ("TC DIGITAL", "tc_d"),
)

# Index-linked fee formula: per operation, a share of the index rate; per peso, a commission.
FEE_PF_RATE_SHARE = 0.315
FEE_PF_AMOUNT_SHARE = 0.01
FEE_AV_RATE_SHARE = 0.32
FEE_AV_AMOUNT_SHARE = 0.0125

# Index rate resolution: days a primary value stays in force and its plausible range.
RATE_LOOKBACK_DAYS = 7
RATE_MIN = 10000.0
RATE_MAX = 200000.0

# Month-end nowcast: mean days of a month when no closed month exists, the progress at which the
# seasonal weight vanishes, the run-rate weight cap, the prior-month floor and the forecast cap.
DEFAULT_MONTH_DAYS = 20.0
SEASONAL_FADE = 0.70
SEASONAL_WEIGHT = 0.15
RUN_WEIGHT_CAP = 0.85
RUN_WEIGHT_SLOPE = 1.2
PRIOR_WEIGHT_FLOOR = 0.05
FORECAST_CAP = 1.25
# Seasonal model: closed months needed, months needed for a seasonal factor, 90% z value.
MIN_CLOSED_MONTHS = 2
SEASONAL_MIN_MONTHS = 24
INTERVAL_Z = 1.645

# Series projected six months ahead, with their ledger role.
PROJECTION_SERIES = (
    ("AVANCE", "av_o"),
    ("REFINANCIAMIENTO", "pf_o"),
    ("TDC TITULAR", "tc_t"),
    ("TDC ADICIONAL", "tc_a"),
    ("PLAN ZERO PER", "pz_o"),
)
PROJECTION_HORIZON = 6

# Short Spanish month names, January first.
MONTH_LABELS = ("ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC")

# Threshold below the three-month average that raises a conversion alert.
ALERT_DROP = 0.10

# Shift unit detection: percentile and thresholds of milliseconds and seconds.
SHIFT_PERCENTILE = 0.95
SHIFT_MS_THRESHOLD = 10000.0
SHIFT_S_THRESHOLD = 100.0

# When each row of a source arrived; the other sources hold no such time.
ARRIVAL_COLUMNS = {"agent_activity": "loaded_at", "agent_commissions": "booked_at",
                   "lead_loads": "loaded_at", "client_ledger": "reported_at"}

# Rolling headcount: days back that each date looks, and the name of all campaigns together.
HEADCOUNT_SPANS = (7, 28, 91)
ALL_CAMPAIGNS = "TODAS"

# Nowcast ranges: the share of outcomes that they should hold, and the past errors that takes.
INTERVAL_PERCENT = 90
INTERVAL_MIN_ERRORS = 9

# Campaign names that an unknown label in the commission sales may stand for.
KNOWN_CAMPAIGN_NAMES = (
    "AVANCE", "AVANCE EXTERNO", "REFINANCIAMIENTO", "PAGO FLEXIBLE", "TDC", "TDC TITULAR",
    "TC TITULAR", "TDC ADICIONAL", "TC ADICIONAL", "PLAN ZERO", "PLAN ZERO OPERA", "PLAN ZERO PER",
    "PER", "SEG. DESGRAVAMEN", "SEGUROS DESGRAVAMEN AVANCE", "CONSUMO")

# Seasonal model: waves in a year, possible changes of trend in the first part of the history, how many
# months of evidence slopes and seasons must outweigh, and how often trend and season are fitted in turn.
SEASON_WAVES = 2
TREND_BREAKS = 4
TREND_BREAK_REACH = 0.95
SLOPE_PRIOR = 1.0
BREAK_PRIOR = 1.0
SEASON_PRIOR = 5.0
FIT_TURNS = 5
