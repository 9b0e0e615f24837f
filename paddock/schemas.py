"""Declared schemas of the raw packet streams and the compacted outputs.

Raw packets are read with these schemas rather than inferred ones, so a
producer that drops or renames a column fails loudly instead of silently
yielding NULLs. Column names are the game's packet field names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TS = TimestampNTZType()
WHEEL_ARRAY = ArrayType(DoubleType())

# Packet type of every raw stream, as carried in its packetId column.
PACKET_IDS = {
    "car_motion": 0,
    "session_packets": 1,
    "lap_data": 2,
    "participants": 4,
    "car_setups": 5,
    "car_telemetry": 6,
}

STREAMS = tuple(PACKET_IDS)

# Wheel order of every per-wheel array: rear left, rear right, front left, front right.
WHEELS = ("RL", "RR", "FL", "FR")

DATE_COLS = ("year", "month", "day")

HEADER = ("packetId", "sessionUID", "sessionTime", "frameIdentifier")


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_COMMON_HEAD = [
    ("packetFormat", INT),
    ("packetId", INT),
    ("sessionUID", BIGINT),
    ("sessionTime", DOUBLE),
    ("frameIdentifier", BIGINT),
]
_COMMON_TAIL = [("year", INT), ("month", INT), ("day", INT), ("ingestTime", TS)]

RAW_SCHEMAS: dict[str, StructType] = {
    "car_telemetry": _struct(
        _COMMON_HEAD
        + [
            ("speed", INT),
            ("throttle", DOUBLE),
            ("steer", DOUBLE),
            ("brake", DOUBLE),
            ("clutch", INT),
            ("gear", INT),
            ("engineRPM", INT),
            ("drs", INT),
            ("engineTemperature", INT),
        ]
        + _COMMON_TAIL
    ),
    "car_status": _struct(
        _COMMON_HEAD
        + [
            ("fuelMix", INT),
            ("pitLimiterStatus", INT),
            ("fuelInTank", DOUBLE),
            ("fuelRemainingLaps", DOUBLE),
            ("tyreCompound", INT),
            ("tyresAgeLaps", INT),
            ("tyresWear", WHEEL_ARRAY),
            ("ersStoreEnergy", DOUBLE),
            ("ersDeployMode", INT),
            ("ersDeployedThisLap", DOUBLE),
        ]
        + _COMMON_TAIL
    ),
    "lap_data": _struct(
        _COMMON_HEAD
        + [
            ("lastLapTimeInMS", BIGINT),
            ("currentLapTimeInMS", BIGINT),
            ("sector1TimeInMS", INT),
            ("sector2TimeInMS", INT),
            ("lapDistance", DOUBLE),
            ("totalDistance", DOUBLE),
            ("carPosition", INT),
            ("currentLapNum", INT),
            ("pitStatus", INT),
            ("sector", INT),
            ("currentLapInvalid", INT),
        ]
        + _COMMON_TAIL
    ),
    "car_motion": _struct(
        _COMMON_HEAD
        + [
            ("worldPositionX", DOUBLE),
            ("worldPositionY", DOUBLE),
            ("worldPositionZ", DOUBLE),
            ("worldVelocityX", DOUBLE),
            ("worldVelocityY", DOUBLE),
            ("worldVelocityZ", DOUBLE),
            ("gForceLateral", DOUBLE),
            ("gForceLongitudinal", DOUBLE),
            ("gForceVertical", DOUBLE),
            ("yaw", DOUBLE),
            ("pitch", DOUBLE),
            ("roll", DOUBLE),
            ("frontWheelsAngle", DOUBLE),
            ("wheelSpeed", WHEEL_ARRAY),
            ("wheelSlip", WHEEL_ARRAY),
            ("suspensionPosition", WHEEL_ARRAY),
            ("suspensionVelocity", WHEEL_ARRAY),
            ("suspensionAcceleration", WHEEL_ARRAY),
        ]
        + _COMMON_TAIL
    ),
    "car_setups": _struct(
        _COMMON_HEAD
        + [
            ("frontWing", INT),
            ("rearWing", INT),
            ("onThrottle", INT),
            ("offThrottle", INT),
            ("frontCamber", DOUBLE),
            ("rearCamber", DOUBLE),
            ("frontToe", DOUBLE),
            ("rearToe", DOUBLE),
            ("frontSuspension", INT),
            ("rearSuspension", INT),
            ("frontAntiRollBar", INT),
            ("rearAntiRollBar", INT),
            ("frontSuspensionHeight", INT),
            ("rearSuspensionHeight", INT),
            ("brakePressure", INT),
            ("brakeBias", INT),
            ("rearLeftTyrePressure", DOUBLE),
            ("rearRightTyrePressure", DOUBLE),
            ("frontLeftTyrePressure", DOUBLE),
            ("frontRightTyrePressure", DOUBLE),
            ("ballast", INT),
            ("fuelLoad", DOUBLE),
        ]
        + _COMMON_TAIL
    ),
    "session_packets": _struct(
        _COMMON_HEAD
        + [
            ("weather", INT),
            ("trackTemperature", INT),
            ("airTemperature", INT),
            ("totalLaps", INT),
            ("trackLength", INT),
            ("sessionType", INT),
            ("trackId", INT),
            ("sessionTimeLeft", INT),
            ("sessionDuration", INT),
            ("pitSpeedLimit", INT),
            ("aiDifficulty", INT),
            ("steeringAssist", INT),
            ("brakingAssist", INT),
            ("gearboxAssist", INT),
            ("DRSAssist", INT),
            ("dynamicRacingLine", INT),
            ("dynamicRacingLineType", INT),
        ]
        + _COMMON_TAIL
    ),
    "participants": _struct(
        _COMMON_HEAD
        + [
            ("aiControlled", INT),
            ("teamId", INT),
            ("raceNumber", INT),
            ("nationality", INT),
            ("name", STRING),
        ]
        + _COMMON_TAIL
    ),
}

# Output columns of the compacted tables, in stored order.
TELEMETRY_COLUMNS = HEADER + (
    "engineRPM",
    "throttle",
    "brake",
    "clutch",
    "gear",
    "speed",
    "steer",
    "drs",
) + DATE_COLS

LAPS_COLUMNS = HEADER + (
    "currentLapTimeInMS",
    "sector1TimeInMS",
    "sector2TimeInMS",
    "currentLapNum",
    "currentLapInvalid",
    "lapDistance",
    "sector",
    "lastLapTimeInMS",
    "totalDistance",
) + DATE_COLS

MOTION_SCALARS = (
    "worldPositionX",
    "worldPositionY",
    "worldPositionZ",
    "worldVelocityX",
    "worldVelocityY",
    "worldVelocityZ",
    "gForceLateral",
    "gForceLongitudinal",
    "gForceVertical",
    "yaw",
    "pitch",
    "roll",
    "frontWheelsAngle",
)

# The motion arrays that are flattened, each into one column per wheel.
MOTION_ARRAYS = (
    "wheelSpeed",
    "wheelSlip",
    "suspensionPosition",
    "suspensionVelocity",
    "suspensionAcceleration",
)

SETUP_VALUES = (
    "rearLeftTyrePressure",
    "rearRightTyrePressure",
    "frontLeftTyrePressure",
    "frontRightTyrePressure",
    "frontSuspensionHeight",
    "frontWing",
    "frontToe",
    "frontCamber",
    "frontSuspension",
    "frontAntiRollBar",
    "rearSuspensionHeight",
    "rearWing",
    "rearToe",
    "rearCamber",
    "rearSuspension",
    "rearAntiRollBar",
    "onThrottle",
    "offThrottle",
    "brakePressure",
    "brakeBias",
    "fuelLoad",
    "ballast",
)

SETUP_COLUMNS = HEADER + SETUP_VALUES + DATE_COLS

SESSION_ATTRIBUTES = (
    "sessionType",
    "trackId",
    "trackLength",
    "dynamicRacingLine",
    "dynamicRacingLineType",
    "aiDifficulty",
    "weather",
    "steeringAssist",
    "DRSAssist",
    "gearboxAssist",
    "brakingAssist",
    "totalLaps",
    "trackTemperature",
    "airTemperature",
)

PARTICIPANT_VALUES = ("name", "teamId")

SESSION_COLUMNS = ("sessionUID",) + SESSION_ATTRIBUTES + DATE_COLS + PARTICIPANT_VALUES


def motion_wheel_columns() -> tuple[str, ...]:
    """Names of the twenty flattened wheel columns, array by array."""
    return tuple(f"{name}{wheel}" for name in MOTION_ARRAYS for wheel in WHEELS)


MOTION_COLUMNS = HEADER + MOTION_SCALARS + DATE_COLS + motion_wheel_columns()
