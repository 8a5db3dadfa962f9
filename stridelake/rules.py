"""Domain constants: event and topic names, defaults, thresholds and bands."""

# The `stream_type` and topic of each event type.
POINT_EVENT = "run"
WEATHER_EVENT = "weather"
AIR_EVENT = "airquality"
POINT_TOPIC = "running-live-data"
WEATHER_TOPIC = "weatherdata"
AIR_TOPIC = "airquality"
TOPICS = (POINT_TOPIC, WEATHER_TOPIC, AIR_TOPIC)

# Short aliases that producers may use instead of the full field names.
FIELD_ALIASES = {
    "latitude": "lat",
    "longitude": "lon",
    "elevation": "ele",
    "timestamp": "time",
    "heart_rate": "hr",
    "cadence": "cad",
    "distance": "dist",
    "temperature": "temp",
    "humidity": "hum",
}

# Fields required to score a point, and defaults for missing measurements and readings.
REQUIRED_POINT_FIELDS = ("heart_rate", "latitude", "longitude", "timestamp")
POINT_DEFAULTS = {"cadence": 0, "elevation": 0.0, "distance": 0.0}
CONDITION_DEFAULTS = {"temperature": 20.0, "humidity": 50.0, "aqi": 50}

# Sessions are named `corsa_<place>_<number>` after the nearest place in range.
SESSION_PREFIX = "corsa"
UNKNOWN_PLACE = "sconosciuta"
MAX_PLACE_DISTANCE_KM = 100.0

# Default fatigue threshold in bpm above the expected heart rate, used until a model provides its own,
# and the two statuses shown to runners.
FATIGUE_THRESHOLD = 15.0
FATIGUED = "AFFATICAMENTO"
RESTED = "OK"

# The critical alert is evaluated every 10 seconds and fires on more than 8 fatigued points in 15 seconds.
ALERT_PERIOD_SECONDS = 10
ALERT_LOOKBACK_SECONDS = 15
ALERT_POINT_LIMIT = 8
ALERT_SEVERITY = "critical"

# Duration and slide interval of the efficiency windows, and the allowed lateness for live windows.
WINDOW_SECONDS = 60
WINDOW_SLIDE_SECONDS = 30
LATENESS_SECONDS = 30

# Gaps between consecutive points above these thresholds mark a pause and the end of a run, respectively.
PAUSE_SECONDS = 60
SESSION_GAP_SECONDS = 1800

# Entries retained per session in the live feeds, and the row limit of each live panel.
POINT_FEED_LENGTH = 1000
EFFICIENCY_FEED_LENGTH = 100
PANEL_ROW_LIMITS = {"route": 1000, "heart_rate": 500, "fatigue": 100, "efficiency": 100}

# Dashboard time ranges and session picker limit.
LIVE_RANGE_SECONDS = 300
HISTORY_RANGE_DAYS = 30
HISTORY_BUCKET_DAYS = 30
SESSION_PICKER_LIMIT = 1000

# Colour bands: the lowest band, then each higher band mapped to its inclusive lower bound.
EFFICIENCY_BANDS = ("red", {"amber": 0.8, "green": 1.2})
HEART_RATE_BANDS = ("green", {"yellow": 140, "red": 165})
CADENCE_BANDS = ("red", {"yellow": 150, "green": 165})

# Expected heart rate model: features, label, random forest hyperparameters and holdout split.
FEATURES = ("cadence", "elevation", "distance", "temperature", "humidity", "aqi")
LABEL = "heart_rate"
FOREST_NUM_TREES = 30
FOREST_MAX_DEPTH = 6
HOLDOUT_FRACTION = 0.3
SEED = 42
