"""Fixed values of the flow report that results depend on."""

# Labels with a meaning of their own: the linear fallback of stages 1-2, the
# four-letter text shown for a missing stage row or null service, and the
# label the final stage resolves.
LINEAR_TV = "Linear TV"
MISSING_LABEL = "NULL"
UNKNOWN = "Unknown"

# Sessions count only when strictly longer than this many seconds.
MIN_DURATION_SECONDS = 30

# A path is kept when it has more than this many joined rows (or is linear at stage 2).
MIN_PATH_ROWS = 10

# Number of largest paths drawn in the flow diagram.
TOP_N = 30

# Evidence phases in display order, and the fall-through phase.
PHASES = ("phase1", "phase2a", "phase2b", "none")
NO_PHASE = "none"

# Node colour for labels without a palette entry.
DEFAULT_NODE_COLOR = "#7F8C8D"

# Link colours by link class: the three resolution phases and the default.
LINK_COLORS = {
    "phase1": "rgba(46, 204, 113, 0.5)",
    "phase2a": "rgba(52, 152, 219, 0.5)",
    "phase2b": "rgba(155, 89, 182, 0.5)",
    "default": "rgba(189, 195, 199, 0.3)",
}

# Confidence thresholds offered to report users: 0.0, 0.1, ..., 1.0.
CONFIDENCE_STEPS = tuple(k / 10 for k in range(11))
