"""Variable names and fixed constants of the gauge data model."""

# Variables a logger or transmission file can carry, in output order.
READING_VARIABLES = [
    "p_wtr_1", "p_wtr_2", "p_wtr_3", "t_wtr_1", "t_wtr_2", "t_air", "t_air_baro",
    "p_air_baro", "precip_cum", "batt_v", "p_air_int",
]

SENSORS = (1, 2, 3)

# Sensor operating modes found in the setup table.
MODE_PRESSURE = "pressure"
MODE_CURRENT = "current"
MODE_CENTIMETER = "centimeter"
MODE_METER = "meter"

# Field separators by file format: transmissions comma, logger csv semicolon, "mon" seven spaces.
FORMAT_SEPARATORS = {"tx": ",", "csv": ";", "mon": "       "}

# Accepted time layouts of the first field, tried in this order.
TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd HH:mm:ss'.0'"]

# Hydrology constants.
HPA_PER_METRE = 98.2            # hPa of water column per metre of level
RATING_A = 7.50536              # rating curve q = a * h ** b
RATING_B = 2.34002
SPRING_COEF = 0.17              # air-temperature discharge model q = c * t ** 3.4
AUTUMN_COEF = 0.31
TEMP_EXPONENT = 3.4
MEASURED_UNC = 0.15             # relative uncertainty of measured discharge
MODELLED_UNC = 0.7              # relative uncertainty of modelled discharge
ERRONEOUS_PRESSURE = 1450.0     # a corrected pressure of exactly this is a logger fault
MIN_BARO_DIFF = 5.0             # hPa: water pressure must exceed air pressure by more
BATTERY_LIMIT = 11.5            # volts
ROLLING_ROWS = 240
PRECIP_TOLERANCE = 0.1          # mm: drops larger than this are gauge resets
PRECIP_ROLLOVER = 1000.0        # mm: counter wraps here
KM3_PER_M3S_HOUR = 1e-9 * 3600  # one hour of 1 m3/s in km3
