"""Match telemetry analytics on Spark.

Running kill/death/assist statistics, windowed damage leaderboards and
distance travelled, plus the data-quality, player and learned jobs around
them, for kill, damage and movement feeds of multiplayer matches. Every job
is a DataFrame transformation; the streaming jobs run the same logic under
Structured Streaming with checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
