"""Domain constants of the remaining-useful-life (RUL) workload.

All of them are keyword defaults of the operators, so a different fleet or
export can override them without touching code.
"""

# The 16 serving features, in the fixed order in which models receive them:
# two operating settings and the fourteen wear-carrying sensors.
FEATURES = (
    "op_setting_1", "op_setting_2",
    "sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8",
    "sensor_9", "sensor_11", "sensor_12", "sensor_13", "sensor_14",
    "sensor_15", "sensor_17", "sensor_20", "sensor_21",
)

# The eight telemetry columns that training never uses (constant or
# two-valued channels), plus the helper column of the last-cycle join.
UNUSED_COLUMNS = (
    "op_setting_3", "sensor_1", "sensor_5", "sensor_6",
    "sensor_10", "sensor_16", "sensor_18", "sensor_19",
)
HELPER_COLUMN = "max_cycle"

# Sensors plotted by default in a unit's sensor chart.
DEFAULT_SERIES = ("sensor_2", "sensor_3", "sensor_4", "sensor_7")

# Column-name prefixes that select features in the pre-labelled export.
LABELLED_PREFIXES = ("operational_setting", "sensor_")

RUL_CAP = 125            # piecewise-linear label cap, in cycles
HORIZON = 30             # "fails within W cycles", inclusive
PROBABILITY_THRESHOLD = 0.5
CRITICAL_BELOW = 30.0    # band bounds are strict: 30.0 is already "warning"
WARNING_BELOW = 60.0
TEST_FRACTION = 0.25
SEED = 42

# Asymmetric maintenance score: early predictions are scaled by 13, late
# (dangerous) ones by 10.
EARLY_SCALE = 13.0
LATE_SCALE = 10.0

FOREST_TREES = 200
FOREST_DEPTH = 10
FOREST_BINS = 32
# Rows per partition while fitting, and the least number of partitions.
FOREST_PARTITION_ROWS = 700_000
FOREST_MIN_PARTITIONS = 8

BAND_CRITICAL = "critical"
BAND_WARNING = "warning"
BAND_HEALTHY = "healthy"

SOURCE_MODEL = "model"
SOURCE_HEURISTIC = "heuristic"

# Telemetry naming (scheme A) and the pre-labelled export (scheme B).
UNIT = "unit"
CYCLE = "cycle"
LABELLED_UNIT = "unit_number"
LABELLED_CYCLE = "time_in_cycles"
SUPPLIED_RUL = "RUL"

# Largest number of rows a join side may have to be broadcast; beyond it
# the join shuffles both sides on the key.
BROADCAST_MAX_ROWS = 2_000_000
