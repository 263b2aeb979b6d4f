"""Declared schemas of the eight input tables and the result tables.

Every flow job reads its inputs through these declarations: a table must
carry each required column with a usable type, and only the declared
columns are projected, so extra columns never reach a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP_NTZ = T.TimestampNTZType()
BOOLEAN = T.BooleanType()

SESSION_TABLES = (
    "session_raw",
    "session_processed",
    "session_apv_assign",
    "session_unknown_assign",
)
DECISION_TABLES = ("title_update_specific", "title_update_generic")
EVIDENCE_TABLES = ("title_app_dist", "app_dist")
INPUT_TABLES = SESSION_TABLES + DECISION_TABLES + EVIDENCE_TABLES
PALETTE_TABLE = "service_palette"

# Columns each flow job needs, in table order, with the type the job expects.
REQUIRED_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "session_raw": [
        ("smba_id", STRING),
        ("content_id", STRING),
        ("start_time", TIMESTAMP_NTZ),
        ("title_id", STRING),
        ("season", LONG),
        ("start_month", DATE),
        ("old_service", STRING),
        ("old_content_type", STRING),
        ("service", STRING),
        ("content_type", STRING),
        ("duration", LONG),
        ("app_probability_score", DOUBLE),
    ],
    "session_processed": [
        ("smba_id", STRING),
        ("content_id", STRING),
        ("start_time", TIMESTAMP_NTZ),
        ("title_id", STRING),
        ("start_month", DATE),
        ("service", STRING),
    ],
    "session_apv_assign": [
        ("smba_id", STRING),
        ("content_id", STRING),
        ("start_time", TIMESTAMP_NTZ),
        ("title_id", STRING),
        ("start_month", DATE),
        ("service", STRING),
    ],
    "session_unknown_assign": [
        ("smba_id", STRING),
        ("content_id", STRING),
        ("start_time", TIMESTAMP_NTZ),
        ("title_id", STRING),
        ("season", LONG),
        ("start_month", DATE),
        ("service", STRING),
    ],
    "title_update_specific": [
        ("smba_id", STRING),
        ("start_month", DATE),
        ("title_id", STRING),
        ("season", LONG),
        ("service", STRING),
    ],
    "title_update_generic": [
        ("smba_id", STRING),
        ("start_month", DATE),
        ("title_id", STRING),
        ("season", LONG),
        ("service", STRING),
    ],
    "title_app_dist": [
        ("smba_id", STRING),
        ("start_month", DATE),
        ("title_id", STRING),
        ("season", LONG),
        ("service", STRING),
    ],
    "app_dist": [
        ("smba_id", STRING),
        ("start_month", DATE),
        ("service", STRING),
    ],
    "service_palette": [
        ("label", STRING),
        ("color", STRING),
    ],
}

# Columns that only some jobs read; they are projected when present and are
# null otherwise, so the core flow jobs run on tables without them.
OPTIONAL_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "session_raw": [("loaded_at", TIMESTAMP_NTZ)],
    "title_app_dist": [("share", DOUBLE)],
    "app_dist": [("share", DOUBLE)],
}

# Alternative types a column may have and still be read (cast to the declared one).
ACCEPTED_ALTERNATIVES: dict[str, tuple[T.DataType, ...]] = {
    "duration": (DOUBLE,),
}


def declared_schema(table: str) -> T.StructType:
    """The full declared schema of an input table (required then optional columns)."""
    cols = REQUIRED_COLUMNS[table] + OPTIONAL_COLUMNS.get(table, [])
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


STAGES = ("stage1", "stage2", "stage3", "stage4", "stage5")

PATHS_SCHEMA = T.StructType(
    [T.StructField(s, STRING, True) for s in STAGES]
    + [
        T.StructField("assignment_phase", STRING, True),
        T.StructField("value", DOUBLE, True),
    ]
)

NODES_SCHEMA = T.StructType(
    [
        T.StructField("node_id", LONG, True),
        T.StructField("node_key", STRING, True),
        T.StructField("stage_index", LONG, True),
        T.StructField("label", STRING, True),
        T.StructField("total", DOUBLE, True),
        T.StructField("position", LONG, True),
        T.StructField("n_nodes", LONG, True),
        T.StructField("x", DOUBLE, True),
        T.StructField("y", DOUBLE, True),
        T.StructField("color", STRING, True),
    ]
)

LINKS_SCHEMA = T.StructType(
    [
        T.StructField("link_id", LONG, True),
        T.StructField("hop", LONG, True),
        T.StructField("path_order", LONG, True),
        T.StructField("source", LONG, True),
        T.StructField("target", LONG, True),
        T.StructField("source_label", STRING, True),
        T.StructField("target_label", STRING, True),
        T.StructField("assignment_phase", STRING, True),
        T.StructField("value", DOUBLE, True),
        T.StructField("link_class", STRING, True),
        T.StructField("color", STRING, True),
    ]
)
