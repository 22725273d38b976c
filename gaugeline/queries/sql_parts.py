"""DuckDB SQL fragments shared by the query modules."""

VALID_TIME = "regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
HOUR = f"CASE WHEN {VALID_TIME} THEN CAST(substr(obs_time, 1, 2) AS INT) END"
YEAR_MONTH = "year(obs_date) AS year, month(obs_date) AS month"
IS_USABLE = "station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(value)"
VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

RECORDS = """(
    SELECT 'temperature' AS measure, station, obs_date, obs_time, temp_c AS value, received_at
    FROM temperature_readings
    UNION ALL
    SELECT 'precipitation', station, obs_date, obs_time, precip_mm, received_at FROM precipitation_readings
)"""
TEMPERATURE = f"(SELECT *, {HOUR} AS obs_hour FROM {RECORDS} WHERE measure = 'temperature' AND {IS_USABLE})"
PRECIPITATION = f"(SELECT *, {HOUR} AS obs_hour FROM {RECORDS} WHERE measure = 'precipitation' AND {IS_USABLE})"
OBS_TIMESTAMP = f"CASE WHEN {VALID_TIME} THEN obs_date + CAST(obs_time AS TIME) END"
CURRENT_TEMPERATURES = f"""(
    SELECT station, {OBS_TIMESTAMP} AS moment, first(value ORDER BY received_at DESC, value DESC) AS value
    FROM {TEMPERATURE} WHERE obs_hour IS NOT NULL GROUP BY ALL
)"""

LOCATED_STATIONS = (
    f"(SELECT * FROM stations WHERE station IS NOT NULL AND {VALID_COORDINATES})"
)
POSITIONS = f"""(
    SELECT station, latitude, longitude FROM {LOCATED_STATIONS}
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY latitude, longitude) = 1
)"""
REGION_MEMBERS = "(SELECT DISTINCT region_name, station FROM region_stations WHERE region_name IS NOT NULL)"
TARGETS = f"(SELECT * FROM forecast_targets WHERE target_date IS NOT NULL AND {VALID_COORDINATES})"
TARGET_HOURS = (
    "(SELECT unnest([0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22]) AS target_hour)"
)
ALL_HOURS = "(SELECT CAST(range AS INT) AS target_hour FROM range(24))"
CORRECTED_BANDWIDTHS = "(SELECT 500 AS h_distance, 100 AS h_date, 5 AS h_time)"
KERNELS = "(SELECT unnest(['sum', 'product']) AS kernel)"
HISTORY = f"""(
    SELECT station, obs_date, obs_hour, value FROM {TEMPERATURE}
    WHERE obs_hour IS NOT NULL AND NOT (month(obs_date) = 2 AND day(obs_date) = 29)
)"""
IN_STANDARD_HISTORY = (
    "obs_date <= DATE '2014-07-10' AND month(obs_date) <> 2 AND day(obs_date) <> 29"
)
DAYS_BEFORE = "(DATE '2014-07-10' - obs_date) % 365"
WEIGHTED_MEAN = "sum(weight * value) / nullif(sum(weight), 0)"


def to_decimal(value: str) -> str:
    """Return SQL that casts ``value`` to a decimal with scale 6."""
    return f"CAST({value} AS DECIMAL(30, 6))"


def rounded_ratio(total: str, count: str) -> str:
    """Return SQL dividing an exact total by a count in integer arithmetic, rounded half away from zero to 0.1."""
    scaled_total = f"CAST(abs({total}) * 1000000 AS HUGEINT)"
    return f"CAST(sign({total}) * (({scaled_total} + 50000 * ({count})) // (100000 * ({count}))) AS DOUBLE) / 10"


def snap_to_zero(value: str) -> str:
    """Return SQL that replaces ``value`` with 0 if its magnitude is below 1e-9."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def great_circle_km(
    lat1: str, lon1: str, lat2: str = "55.9", lon2: str = "12.7166"
) -> str:
    """Return SQL for the haversine distance in kilometres, by default to the standard forecast's location."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"2 * 6367 * asin(sqrt(greatest(0, least(1, {haversine}))))"


def gaussian_weight(distance: str, bandwidth: float | str) -> str:
    """Return SQL for the Gaussian kernel weight of a distance."""
    return f"exp(-pow(({distance}) / {bandwidth}, 2))"


def hour_distance(hour1: str, hour2: str) -> str:
    """Return SQL for the circular distance between two hours of the day."""
    return f"least(abs({hour1} - {hour2}), 24 - abs({hour1} - {hour2}))"


def day_distance(date: str = "DATE '2014-07-10'") -> str:
    """Return SQL for the circular distance in days from ``obs_date`` to a later date, using a 365-day year."""
    return f"least(({date} - obs_date) % 365, 365 - ({date} - obs_date) % 365)"


def combine_weights(*weights: str) -> str:
    """Return SQL that sums or multiplies the weights, depending on the ``kernel`` column."""
    return f"CASE kernel WHEN 'sum' THEN {' + '.join(weights)} ELSE {' * '.join(weights)} END"


def parse_number(text: str) -> str:
    """Return SQL that parses a text field as a finite number, yielding null for invalid input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parsed_lines(table: str, require_time: bool) -> str:
    """Return a subquery that parses raw lines into typed fields and a validation status (``verdict``)."""
    return f"""(
    SELECT *, CASE WHEN fields < 4 THEN 'too_short'
                   WHEN station = '' THEN 'no_station'
                   WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN obs_hour IS NULL AND {require_time} THEN 'bad_time'
                   WHEN value IS NULL THEN 'bad_number'
                   ELSE 'good' END AS verdict
    FROM (
        SELECT line_id, file_name, len(f) AS fields, f[1] AS station, f[3] AS obs_time, {HOUR} AS obs_hour,
               CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[2] >= '0001'
                    THEN TRY_CAST(f[2] AS DATE) END AS obs_date,
               {parse_number("f[4]")} AS value
        FROM (SELECT *, string_split(raw_line, ';') AS f FROM {table})
    )
)"""


def daily_extremes(readings: str = TEMPERATURE) -> str:
    """Return a subquery for the maximum and minimum value per station and day."""
    return f"(SELECT station, obs_date, max(value) AS max_day, min(value) AS min_day FROM {readings} GROUP BY ALL)"


def daily_totals(readings: str = PRECIPITATION) -> str:
    """Return a subquery for the exact decimal total per station and day."""
    return f"(SELECT station, obs_date, sum({to_decimal('value')}) AS total FROM {readings} GROUP BY ALL)"


def standard_forecast(readings: str, stations: str) -> str:
    """Return a subquery for both kernels' predictions with the standard settings, weighting each reading separately."""
    weights = (
        gaussian_weight("swapped_km", 500000),
        gaussian_weight(DAYS_BEFORE, 100),
        gaussian_weight(hour_distance("obs_hour", "target_hour"), 5),
    )
    return f"""(
    WITH distances AS (
        SELECT station, min({great_circle_km("longitude", "latitude", "12.7166", "55.9")}) AS swapped_km
        FROM {stations} GROUP BY ALL
    ), terms AS (
        SELECT *, {combine_weights(*weights)} AS weight FROM (SELECT * FROM {KERNELS}, {TARGET_HOURS})
        LEFT JOIN (SELECT * FROM {readings} JOIN distances USING (station) WHERE {IN_STANDARD_HISTORY}) ON true
    )
    SELECT kernel, target_hour, {WEIGHTED_MEAN} AS prediction FROM terms GROUP BY ALL
)"""


EXTREMES_TOTAL = f"sum({to_decimal('max_day')} + {to_decimal('min_day')})"
VALUE_TOTAL = f"sum({to_decimal('value')})"
MEAN_PER_STATION = rounded_ratio(VALUE_TOTAL, "count(DISTINCT station)")
MONTHLY_MEANS = f"""(
    SELECT station, {YEAR_MONTH}, avg((max_day + min_day) / 2) AS mean
    FROM {daily_extremes()} WHERE year(obs_date) BETWEEN 1960 AND 2014 GROUP BY ALL
)"""
DISTANCES = f"""(
    SELECT station, min({great_circle_km("latitude", "longitude")}) AS distance_km,
           min({great_circle_km("longitude", "latitude", "12.7166", "55.9")}) AS swapped_km
    FROM {LOCATED_STATIONS} GROUP BY ALL
)"""
TARGET_DISTANCES = f"""(
    SELECT target_id, target_date, station,
           min({great_circle_km("s.latitude", "s.longitude", "t.latitude", "t.longitude")}) AS distance_km
    FROM {LOCATED_STATIONS} s, {TARGETS} t GROUP BY ALL
)"""


def target_forecasts(bandwidths: str, hours: str) -> str:
    """Return a subquery for both kernels' predictions per target with history, at the given hours and bandwidths."""
    distance_weight = gaussian_weight("distance_km", "h_distance")
    day_weight = gaussian_weight(day_distance("target_date"), "h_date")
    hour_weight = gaussian_weight(hour_distance("obs_hour", "target_hour"), "h_time")
    return f"""(
    WITH hourly AS (
        SELECT target_id, obs_hour, h_distance, h_date, count(*) AS readings, sum(value) AS total,
               sum(place + day) AS added, sum((place + day) * value) AS added_total,
               sum(place * day) AS multiplied, sum(place * day * value) AS multiplied_total
        FROM (
            SELECT *, {distance_weight} AS place, {day_weight} AS day
            FROM {HISTORY} JOIN {TARGET_DISTANCES} USING (station),
                 (SELECT DISTINCT h_distance, h_date FROM {bandwidths})
            WHERE obs_date < target_date
        ) GROUP BY ALL
    )
    SELECT target_id, kernel, target_hour, h_distance, h_date, h_time,
           CASE kernel WHEN 'sum' THEN sum(added_total + hour * total) / nullif(sum(added + hour * readings), 0)
                ELSE sum(hour * multiplied_total) / nullif(sum(hour * multiplied), 0) END AS prediction
    FROM (SELECT *, {hour_weight} AS hour FROM hourly NATURAL JOIN {bandwidths}, {KERNELS}, {hours})
    GROUP BY target_id, kernel, target_hour, h_distance, h_date, h_time
)"""
