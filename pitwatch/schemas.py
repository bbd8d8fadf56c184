"""Fixed schemas applied on read.

Payload fields not listed here are ignored. A field whose JSON value has the
wrong type (including a number with a fraction where an integer is expected)
reads as null without affecting the rest of the row.
"""

# Measures of the flattened long table: where each stands in the payload, and its type.
PAYLOAD_FIELDS = {
    "observed_at": ("$.reference_time", "bigint"),
    "clouds": ("$.clouds", "int"),
    "rain_1h": ("$.rain['1h']", "double"),
    "snow_1h": ("$.snow['1h']", "double"),
    "wind_speed": ("$.wind.speed", "double"),
    "wind_deg": ("$.wind.deg", "int"),
    "humidity": ("$.humidity", "int"),
    "pressure": ("$.pressure.press", "int"),
    "temp_k": ("$.temperature.temp", "decimal(5,2)"),
    "feels_k": ("$.temperature.feels_like", "decimal(5,2)"),
    "visibility": ("$.visibility_distance", "int"),
    "status": ("$.status", "string"),
}

# Columns of the long snapshot table, in order.
MEASURES = tuple(PAYLOAD_FIELDS)
LONG_COLUMNS = ("site", "polled_at") + MEASURES

# Positional schema of a probe export CSV.
SENSOR_CSV = "`when` timestamp, smokerTempDegF decimal(5,2), unused decimal(5,2)"
