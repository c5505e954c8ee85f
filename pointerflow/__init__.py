"""pointerflow: Spark-native analytics for streams of 2-D pointer positions.

Devices publish pointer samples as JSON messages on a topic.  This package
turns those messages (read from a topic, or from a dump of one) into
decoded positions, windowed statistics, distances, heatmaps, trajectories
and recognised gestures, in batch and with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; operators never create a session and never
collect data to the driver.
"""

__version__ = "0.2.0"
