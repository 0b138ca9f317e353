"""Schema constants for the market's published data: keys, file families, labels and headers."""

# Identifies a company's monthly folder.
FOLDER_KEY = ["agent", "period"]
# Identifies a scope: one settlement version of a company's month. Each scope's reports are
# independent of other scopes.
SCOPE_KEY = [*FOLDER_KEY, "version"]
# Identifies a published file.
FILE_KEY = [*SCOPE_KEY, "family", "serial"]
# Identifies a metering point in a scope. `meter_id` is the published `meter_code` in lower case.
METER_KEY = [*SCOPE_KEY, "meter_id"]
# Identifies one spelling of a metering point's code in a scope.
METER_CODE_KEY = [*SCOPE_KEY, "meter_code"]
# Identify a metering point's energy in one flow direction, at monthly and daily grain.
SERIES_KEY = [*METER_KEY, "flow"]
SERIES_DAY_KEY = [*SERIES_KEY, "reading_date"]

HOURS_PER_DAY = 24
HOURS = [f"hour_{hour:02d}" for hour in range(1, HOURS_PER_DAY + 1)]

# Metering point attributes in a loss-factor snapshot, in tie-breaking order.
FACTOR_ATTRIBUTES = ["loss_factor", "voltage_level", "importer", "exporter"]

# The relative path from a company's folder to its monthly folders in the publication tree.
PUBLICATION_SUBPATH = "SIC/COMERCIA"

# The file families that hold hourly readings, loss factors and bilateral trades.
READINGS_FAMILY = "aenc"
FACTORS_FAMILY = "tfroc"
TRADES_FAMILY = "contrato"

# Flow labels. No loss factor is applied to meters that are embedded throughout a scope.
IMPORT_FLOW = "I"
EXPORT_FLOW = "E"
EMBEDDED_FLOW = "OA"

# Default version labels for the preliminary and final settlements.
PRELIMINARY_VERSION = "TxR"
FINAL_VERSION = "TxF"

# Mappings from column name to source file header.
READING_HEADERS = {
    "meter_code": "CODIGO SIC",
    "flow": "IMPO - EXPO",
    **{column: f"HORA {hour:02d}" for hour, column in enumerate(HOURS, start=1)},
}
FACTOR_HEADERS = {
    "meter_code": "CODIGO FRONTERA",
    "loss_factor": "FACTOR DE PERDIDAS",
    "voltage_level": "NIVEL DE TENSION",
    "importer": "AGENTE COMERCIAL QUE IMPORTA",
    "exporter": "AGENTE COMERCIAL QUE EXPORTA",
}
TRADE_HEADERS = {
    "contrato": "CONTRATO",
    "vendedor": "VENDEDOR",
    "comprador": "COMPRADOR",
    "tipo": "TIPO",
    "cantidad": "CANTIDAD",
    "precio": "PRECIO",
    "observacion": "OBSERVACIÓN",
}

# File name prefixes and the column-to-header mapping for exported reports.
MONTHLY_REPORT_PREFIX = "Consumo_Mes_aenc"
DAILY_REPORT_PREFIX = "Consumo_Mes_dia_aenc"
REPORT_HEADERS = {
    "meter_id": "CODIGO SIC",
    "flow": "IMPO - EXPO",
    "reading_date": "FECHA",
    "energy_or": "CONSUMO_REFERIDO_OR",
    "energy_stn": "CONSUMO_REFERIDO_STN",
}

# Absolute tolerance (inclusive) for treating two energy values as equal.
ENERGY_TOLERANCE = 0.001
