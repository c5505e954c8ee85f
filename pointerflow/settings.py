"""Default parameters shared by the operators.

The defaults reproduce the behaviour of the original single-device tool:
5 second windows and watermark, 120 pixel heatmap cells, a 50 point
gesture buffer, a detection threshold of 1000 and a 1000 point live view.
"""

# Tumbling window width and watermark delay of the windowed statistics.
WINDOW_WIDTH = "5 seconds"
WINDOW_WIDTH_MS = 5_000
WATERMARK_DELAY = "5 seconds"

# Heatmap cell size in pixels (width, height).
CELL_PX = 120

# Number of points a gesture is matched on, and the distance a match must stay below.
BUFFER_SIZE = 50
DETECTION_THRESHOLD = 1000.0

# Points kept per stream by the live view.
LATEST_POINTS = 1000

# Width of the record-time chunks that order-dependent operators split a
# stream into.  A stream is never processed by a single task: each chunk is
# an independent window partition and only a small carry (the last points
# of earlier chunks) crosses chunk boundaries.  Pick it so the busiest
# stream's chunk fits comfortably in one task; the session setting
# ``pointerflow.chunk.seconds`` overrides it.
CHUNK_SECONDS = 60

# Rows a chunk should hold at most; one with more is cut into finer chunks.
CHUNK_TARGET_ROWS = 200_000

# Rows of a stream that are handed to one task together where each row needs many earlier ones.
BLOCK_ROWS = 10_000

# Upper bound on the number of template points held in each task.
MAX_TEMPLATE_POINTS = 100_000

# Columns that define arrival order within a stream.
ARRIVAL_ORDER = ("arrival", "partition", "offset")
